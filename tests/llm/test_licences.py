from lakeshore.llm.licences import scan_licences


def test_notices_and_nearest_directory(spark):
    filler = "\n".join(f"some words of the text {i} and more in line" for i in range(30))
    rows = [
        ("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/x.txt", filler), ("a/b/c/y.txt", ""),
        ("a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("a/b/z", filler + "\nReleased under the MIT License."),
        ("ab/x.txt", "no license under the sun"), ("a/bc/q.txt", None), ("top.txt", filler + "\nLICENSED UNDER CC BY-NC 4.0!!"), (None, "Released under the MIT License."),
        ("d/notes", "Released under the MIT License."), ("d/other", filler), ("a/x.txt", filler),
    ]
    files = spark.createDataFrame(rows, "path string, text string").selectExpr("*", "0 as match", "7 as folder_id")
    got = sorted(((r["path"], r["licence"], r["inherited_from"]) for r in scan_licences(files).collect()), key=str)
    assert got == sorted([
        ("a/LICENSE", "Apache-2.0", None), ("a/x.txt", "Apache-2.0", "a"), ("a/x.txt", "Apache-2.0", "a"), ("a/b/c/y.txt", "GPL-3.0", "a/b"),
        ("a/b/COPYING.txt", "GPL-3.0", None), ("a/b/z", "MIT", None), ("ab/x.txt", None, None), ("a/bc/q.txt", "Apache-2.0", "a"),
        ("top.txt", "CC-BY-NC-4.0", None), (None, None, None), ("d/notes", "MIT", None), ("d/other", None, None)], key=str)


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0
