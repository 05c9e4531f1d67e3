"""Landing folders.  All files are made up for the tests."""

import datetime as dt
import os
from casewright.sources.landing_folder import file_inventory, landing_documents, relative_path

FILES = {"a/case+1%.xml": "<root>é</root>\r\n ", "a/empty.xml": "", "a/cut.xml": "<root>", "b/c/r 1.pdf.raw.txt": " x\r\n",
         "b/c/r 1.pdf.table.txt": "", "b/half.pdf.raw.txt": "x", "b/other.pdf.table.txt": "y", "b/notes.txt": "no document",
         "b/.transfer.xml": "<ro", "b/_tmp": "", "~$lock": ""}


def written(folder):
    for i, (name, text) in enumerate(FILES.items()):
        path = os.path.join(folder, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return os.path.join(folder, "in")


def at(i):
    return dt.datetime(2023, 11, 14, 22, 13, 20) + dt.timedelta(seconds=i)


def test_inventory_lists_every_file(spark, scratch_dir):
    folder = written(scratch_dir)
    files = file_inventory(spark, folder).withColumn("file_path", relative_path(spark, folder))
    assert {r.file_path: (r.modified, r.size_bytes) for r in files.collect()} == {
        "/" + name: (at(i), len(text.encode())) for i, (name, text) in enumerate(FILES.items())}
    os.makedirs(os.path.join(scratch_dir, "none"))
    assert file_inventory(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_inventory_is_a_stored_table_of_all_names(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "sums")
    os.makedirs(os.path.join(folder, "a", "b", "c"))
    for name in ("a/b/c/.x.crc", "a/é 1%.xml"):
        open(os.path.join(folder, name), "w").close()
    os.symlink(os.path.join(folder, "gone"), os.path.join(folder, "a", "link"))
    files = file_inventory(spark, folder)
    assert files.inputFiles()
    assert {r[0] for r in files.select(relative_path(spark, folder)).collect()} == {"/a/b/c/.x.crc", "/a/é 1%.xml"}


def test_documents_come_back_unchanged(spark, scratch_dir):
    documents, halves = landing_documents(spark, written(scratch_dir))
    assert {tuple(r) for r in documents.collect()} == {
        ("xml", "/a/case+1%.xml", at(0), "<root>é</root>\r\n ", None, None), ("xml", "/a/empty.xml", at(1), "", None, None),
        ("xml", "/a/cut.xml", at(2), "<root>", None, None), ("report", "/b/c/r 1.pdf", at(4), None, " x\r\n", "")}
    assert {tuple(r) for r in halves.collect()} == {("/b/half.pdf", at(5), "table_text"), ("/b/other.pdf", at(6), "raw")}


def test_tasks_read_the_files_by_the_inventory(spark, scratch_dir):
    folder = written(scratch_dir)
    os.makedirs(os.path.join(folder, ".unfinished"))
    with open(os.path.join(folder, ".unfinished", "x.xml"), "w") as file:
        file.write("<root>")
    documents, _ = landing_documents(spark, folder)
    assert documents.inputFiles() and not any(folder in path for path in documents.inputFiles())
    assert documents.where("feed = 'xml'").count() == 3
