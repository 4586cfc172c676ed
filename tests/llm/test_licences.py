"""Tests for licence scanning. The licence notices are truncated and modified for testing."""

import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, lowered, generate_text
from tests.support import final_plan
from trackside.llm.licence_templates import FAMILY_NAMES, TEMPLATES, LicenceTemplate
from trackside.llm.licences import scan_licences

MIT = next(t.text for t in TEMPLATES if t.label == "mit" and t.key_phrases)


def _split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def _places(text: str | None) -> list[tuple]:
    words = _split_words(text)
    names = [(name.label, _split_words(name.text)) for name in FAMILY_NAMES]
    return [
        (label, start, start + len(name))
        for start in range(len(words))
        for label, name in names
        if words[start : start + len(name)] == name
    ]


def test_licence_names_match_on_consecutive_words(spark):
    rng = random.Random(0)
    parts = [
        "CC",
        "by",
        "MIT",
        "License",
        "apache",
        "GNU general public",
        "licensé",
        "x",
    ]
    rows = EDGE_CASE_ROWS + [
        (
            n,
            "".join(
                rng.choice(parts) + rng.choice(" -_\n")
                for _ in range(rng.randrange(12))
            ),
        )
        for n in range(100, 500)
    ]
    rows.append((99, generate_text(1, 50_000) + " mit license"))
    scanned_df = scan_licences(make_documents_df(spark, rows), FAMILY_NAMES)
    assert [
        (row.doc_id, row.n_words, [(m.label, m.start, m.stop) for m in row.matches])
        for row in scanned_df.collect()
    ] == [(doc_id, len(_split_words(text)), _places(text)) for doc_id, text in rows]
    assert "Exchange" not in final_plan(scanned_df)


def test_every_template_matches_its_own_text(spark):
    docs_df = make_documents_df(
        spark, enumerate(template.text for template in TEMPLATES)
    )
    for row in scan_licences(docs_df).collect():
        self_matches = [
            (m.start, m.stop, m.score) for m in row.matches if m.template == row.doc_id
        ]
        assert self_matches == [(0, row.n_words, 1.0)]


def test_fuzzy_match_requires_key_phrases(spark):
    reworded = MIT.replace("any person", "any natural or legal person").replace(
        "files", "pages"
    )
    texts = [
        f"{generate_text(0, 30)} {reworded}",
        MIT.replace("without restriction", "with restriction"),
        " ".join(sorted(MIT.split())),
        MIT[:90],
        MIT[90:],
    ]
    matches = [
        row.matches
        for row in scan_licences(make_documents_df(spark, enumerate(texts))).collect()
    ]
    (match,) = matches[0]
    assert (match.label, match.start) == ("mit", 30) and 0.8 <= match.score < 1
    assert matches[1:] == [[], [], [], []]


def test_repeated_notices_in_long_document_each_match_once(spark):
    n_notices = 20_000
    n_words = len(_split_words(MIT))
    (row,) = scan_licences(
        make_documents_df(spark, [(1, f"{MIT}. " * n_notices)])
    ).collect()
    assert [(m.label, m.start, m.score) for m in row.matches] == [
        ("mit", n * n_words, 1.0) for n in range(n_notices)
    ]


def test_licence_names_match_across_chunk_boundaries(spark):
    texts = ["cc by " * 140_000, "x " + "cc by " * 140_000]
    scanned_dfs = [
        scan_licences(make_documents_df(spark, [(1, text)])) for text in texts
    ]
    starts = [df.select("matches.start").first()[0] for df in scanned_dfs]
    assert starts == [list(range(first, 280_000, 2)) for first in (0, 1)]


def test_empty_input_and_null_text(spark):
    assert scan_licences(make_documents_df(spark, [])).count() == 0
    assert scan_licences(make_documents_df(spark, [(1, None)])).collect() == [
        (1, 0, [])
    ]


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(
            make_documents_df(spark, []),
            [LicenceTemplate("own", "use it freely", ("at no cost",))],
        )
