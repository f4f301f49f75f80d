import textwrap

import pytest

from berthwatch.llm.license_texts import APACHE_NOTICE, MIT_GRANT, TEMPLATES
from berthwatch.llm.licenses import Scanner, find_licenses


def test_every_wording_is_found_and_told_apart():
    scanner = Scanner(TEMPLATES)
    for name, texts in TEMPLATES.items():
        for text in texts:
            found, saved, changes = scanner.match(text)
            assert (found, changes) == (name, "") and saved > 0.3


def test_changes_and_other_lines():
    scanner = Scanner(TEMPLATES)
    assert scanner.match(MIT_GRANT.replace("free of charge", "for a fee"))[2] == "-free -of -charge +for +a +fee"
    assert scanner.match("The driver's licence office is closed on Mondays.") is None
    assert scanner.match("Licensed under the Ashtray License, Version 7.1.") is None
    assert scanner.match("Released under the MIT License.")[0] == "MIT"


def test_table(documents):
    line = "Licensed under CC BY-NC 4.0."
    rows = [(1, f"é one\n{line}\nthree"), (2, None), (3, ""), (4, "x " * 20_000 + APACHE_NOTICE), (4, line), (5, "no notice")]
    found = {(r.doc_id, r.license, r.start) for r in find_licenses(documents(rows)).collect()}
    assert found >= {(1, "CC-BY-NC-4.0", 6), (4, "CC-BY-NC-4.0", 0)}
    assert {(i, name) for i, name, _ in found} == {(1, "CC-BY-NC-4.0"), (4, "CC-BY-NC-4.0"), (4, "Apache-2.0")}


@pytest.mark.parametrize("mark", ["", " * ", "// ", "# ", "dnl "])
@pytest.mark.parametrize("width", [30, 72])
def test_wrapped_headers(mark, width):
    scanner = Scanner(TEMPLATES)
    for name, texts in TEMPLATES.items():
        for text in texts:
            header = textwrap.indent(textwrap.fill(text, width, break_long_words=False), mark, lambda line: True)
            code = f"import os\n\n{header}\n\nprint(os.name)\n"
            (found,) = scanner.scan(code)
            assert (found["license"], found["changes"]) == (name, "")
            assert code[found["start"]:found["end"]] == header[len(mark):]


@pytest.mark.parametrize("between", [" ", "\n", " and so on " * 900])
def test_every_notice_of_a_text_is_found(between):
    wordings = [(name, text) for name, texts in TEMPLATES.items() for text in texts] * 2
    text = between.join(text for _, text in wordings)
    found = Scanner(TEMPLATES).scan(text)
    assert [(f["license"], text[f["start"]:f["end"]], f["changes"]) for f in found] == [(n, t, "") for n, t in wordings]
