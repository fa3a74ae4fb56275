import numpy as np
import pytest

from panelkit.llm.tokens import count_tokens


def split(ids: list[int], end: int) -> list[tuple[int, int, int]]:
    """(document, start, tokens), one id after the other."""
    out, start = [], 0
    for at, token in enumerate(ids):
        if token == end:
            out.append((len(out), start, at - start))
            start = at + 1
    return out + [(len(out), start, len(ids) - start)] * (start < len(ids))


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_documents_cross_blocks(spark, tmp_path, block):
    draw = np.random.default_rng(1)
    files = {"a.bin": [5, 6, 0, 0, 7, 0], "b.bin": [0], "c.bin": [1, 2, 3], "d.bin": [], "e e.bin": draw.integers(0, 20, 300).tolist(), "f.bin": [9] * 50 + [0]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, dtype="<u4").tobytes())
    rows = count_tokens(spark, str(tmp_path), separator=0, block_tokens=block).collect()
    found = {name: sorted((r["document"], r["start"], r["tokens"]) for r in rows if r["file"].replace("%20", " ").endswith("/" + name)) for name in files}
    assert found == {name: split(ids, 0) for name, ids in files.items()}


def test_file_that_ends_within_an_id_is_an_error(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(b"\1\0\0\0\2")  # made up: a torn file
    with pytest.raises(Exception, match="multiple of element size"):
        count_tokens(spark, str(tmp_path), separator=0).collect()
