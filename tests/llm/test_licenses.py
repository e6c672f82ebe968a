"""Licences are found in any layout, anywhere in a document, and only whole."""

from fxloom.llm import licenses

SCHEMA = "doc_id long, text string"


def found(spark, rows, known=None):
    docs = spark.createDataFrame(rows, SCHEMA)
    return {r.doc_id: (r.licenses, r.whole_text)
            for r in licenses.find_licenses(docs, known or licenses.known_licenses(spark)).collect()}


def test_layout_titles_and_copyright_lines_do_not_matter(spark):
    mit = next(text for name, text in licenses.KNOWN if name == "MIT" and len(text) > 500)
    bsd = next(text for name, text in licenses.KNOWN if name == "BSD-3-Clause")
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(" ", "\n")), (2, "Story.\nreleased under THE mit licence\nEnd"),
            (3, None), (4, "MIT"), (5, ""), (6, "The MIT License (MIT)\n\nCopyright © 2020 Someone\n\n" + mit), (None, mit),
            (7, "BSD 3-Clause License\n\nCopyright 2021, Someone\nAll rights reserved.\n\n" + bsd.replace("\n1. ", "\n* ").replace("\n2. ", "\n(2) "))]
    assert found(spark, rows) == {1: (["MIT"], True), 2: (["MIT"], False), 3: ([], False), 4: ([], False), 5: ([], False),
                                  6: (["MIT"], True), None: (["MIT"], True), 7: (["BSD-3-Clause"], True)}


def test_every_known_text_is_found_inside_longer_documents_and_not_when_a_word_differs(spark):
    commented = lambda text: "\n".join(" * " + line for line in text.split("\n"))
    rows = [(i, f"Some program.\n{commented(text)}\nint main()") for i, (_, text) in enumerate(licenses.KNOWN)]
    long = [(1000 + i, text.replace("the", "any", 1)) for i, (_, text) in enumerate(licenses.KNOWN) if len(text) > 500]
    results = found(spark, rows + long)
    assert all(name in results[i][0] and not results[i][1] for i, (name, _) in enumerate(licenses.KNOWN))
    assert all(results[i] == ([], False) for i, _ in long)


def test_full_texts_are_read_from_a_folder(spark, tmp_path):
    """The licence is made up for the test."""
    text = "\n\n".join(f"Article {i}. You may use part {i} of the work for any purpose." for i in range(300))
    (tmp_path / "Sample-1.0.txt").write_text(text)
    (tmp_path / "Short.txt").write_text("Two words")
    rows = [(1, "Preface\n\n" + text.replace("\n\n", " ") + "\n\nAppendix"), (2, text[:-40]), (3, "Two words"), (3, "Two words")]
    assert found(spark, rows, licenses.known_licenses(spark, str(tmp_path))) == {1: (["Sample-1.0"], False), 2: ([], False), 3: ([], False)}


def test_no_documents_and_no_known_texts(spark):
    assert found(spark, []) == {}
    nothing = spark.createDataFrame([], "license string, text string")
    assert found(spark, [(1, "Released under the MIT License.")], nothing) == {1: ([], False)}
