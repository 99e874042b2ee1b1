"""The command line runs the jobs on files."""

from __future__ import annotations

from linemill.__main__ import main


def _text(folder):
    return "".join(p.read_text(encoding="utf-8") for p in sorted(folder.rglob("part-*")))


def test_join_report_from_files(spark, tmp_path):
    facts = ["Beijing Red Star 1", "Shenzhen Thunder 3", "Guangzhou Honda 2", "Beijing Rising 1",
             "Guangzhou Development Bank 2", "Tencent 3", "Bank of Beijing 1", "Nanchang Univ 5"]
    (tmp_path / "facts").write_text("\n".join(facts))
    (tmp_path / "dim").write_text("1 Beijing\n2 Guangzhou\n3 Shenzhen\n4 Xian\n1 Peking")
    assert main(["join-report", str(tmp_path / "facts"), str(tmp_path / "dim"), str(tmp_path / "out")]) == 0
    lines = _text(tmp_path / "out").splitlines()
    assert lines[0] == "factoryname\taddressID\taddressname"
    assert lines[1:] == sorted(lines[1:]) and "Bank of Beijing 1 Peking" in lines and len(lines) == 8


def test_sort_and_pack_from_files(spark, tmp_path):
    (tmp_path / "pairs").write_text("20001,1\n9,1\n-5,2\n80001,0\n")
    main(["sort-fixed", str(tmp_path / "pairs"), str(tmp_path / "sorted")])
    assert _text(tmp_path / "sorted") == "-5\t2\n9\t1\n20001\t1\n80001\t0\n"
    main(["pack-pairs", str(tmp_path / "pairs"), str(tmp_path / "packed")])
    main(["sort-packed", str(tmp_path / "packed"), str(tmp_path / "sorted-packed")])
    assert _text(tmp_path / "sorted-packed") == "-5\t2\n9\t1\n20001\t1\n80001\t0\n"


def test_compact_and_word_count_from_files(spark, tmp_path):
    src = tmp_path / "spool"
    src.mkdir()
    (src / "a").write_text("1\n2\n")
    (src / "b").write_text("3")
    main(["compact", str(src), str(tmp_path / "c"), "--num-files", "1", "--gzip"])
    assert [p.name.endswith(".gz") for p in (tmp_path / "c").rglob("part-*")] == [True]
    (tmp_path / "t").write_text("b a b\n")
    main(["word-count", str(tmp_path / "t"), str(tmp_path / "wc")])
    main(["word-count", str(tmp_path / "t"), str(tmp_path / "wc"), "--overwrite"])
    assert _text(tmp_path / "wc") == "a\t1\nb\t2\n"
