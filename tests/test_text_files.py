"""Files written by the test read back as they were."""

from __future__ import annotations

from feedwright.operators import reviews as R
from feedwright.sources.text_files import read_text_files

FILES = {
    "train/pos/1_9.txt": "good\r\nfilm\n".encode(), "train/neg/2_1.txt": b"bad", "train/neg/3 a_2.txt": b"", "test/pos/4%20b_8.txt": "été".encode(),
    "test/neg/5_3.txt": b"\xff\xfe not text",
}


def test_text_trees_read_back(spark, tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    table = read_text_files(spark, str(tmp_path))
    got = {r.filepath.split(f"{tmp_path}/")[1]: r for r in table.collect()}
    assert got.keys() == FILES.keys()
    for name, content in FILES.items():
        assert got[name].size_bytes == len(content) and got[name].content == (None if b"\xff" in content else content.decode())
    labelled = {r.filepath.rsplit("/", 1)[1]: (r["set"], r.label) for r in R.text_folder(table).collect()}
    assert labelled["1_9.txt"] == ("train", 1) and labelled["2_1.txt"] == ("train", 0)
