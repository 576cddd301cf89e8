"""Test language identification on held-out texts and on each signal in isolation."""

from itertools import product

import pytest

from eventmere.llm.language import (
    fit_text_model,
    identify_languages,
    identify_pages,
    filter_by_language,
)
from eventmere.session import default_settings
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import NO_BROADCAST_CONF, collect_multiset, create_df, collect_tuples

TEXT_SCHEMA = "doc_id bigint, text string, declared string, host string"
# A word that is equally frequent in every synthetic language.
SHARED = "zyx"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{make_prose(n, 60, lang)} {SHARED}", lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    return fit_text_model(documents(spark, rows), sample_per_language=40)


def predict_languages(spark, model, rows):
    texts_df = with_clashing_columns(
        create_df(spark, TEXT_SCHEMA, [(n, *row) for n, row in enumerate(rows)])
    )
    return [
        row[1] for row in sorted(collect_tuples(identify_languages(texts_df, model)))
    ]


def test_unambiguous_text_overrides_declared_language_and_host(spark, model):
    languages = [*SYLLABLES] * 50
    rows = [
        (make_prose(1_000 + n, 12, lang), "fr", "site.de")
        for n, lang in enumerate(languages)
    ]
    assert predict_languages(spark, model, rows) == languages


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_ambiguous_text_falls_back_to_markup_host_domain_and_tld(
    spark, model, settings
):
    languages_by_host = {
        "fr.big.test": ["fr"] * 20,
        "www.big.test": ["de"] * 60,
        "other.test": ["en"] * 150,
    }
    rows = [
        (make_prose(n, 20, lang), None, host)
        for host, languages in languages_by_host.items()
        for n, lang in enumerate(languages)
    ]
    cases = {
        (None, "fr.big.test"): "fr",
        (None, "new.big.test"): "de",
        (None, "unseen.test"): "en",
        (None, "unseen.DE."): "de",
        ("FR-ca", "unseen.test"): "fr",
    }
    with default_settings(spark, settings):
        predictions = predict_languages(
            spark, model, [(SHARED, *case) for case in cases] + rows
        )
    assert predictions[: len(cases)] == list(cases.values())


def test_identify_pages_uses_article_text_declared_language_and_host(spark, model):
    menu = f"<nav>{make_prose(1, 200, 'en')}</nav>"
    pages = [
        (1, None, f"<html>{menu}<p>{make_prose(2, 20, 'de')}"),
        (2, "not an address", f"<html class=x LANG='fr-FR'><p>{SHARED}"),
        (3, "https://me@www.shop.de:8080/fr?x", f"<p>{SHARED}"),
        (4, "", f'<meta content="en" http-equiv="Content-Language"><p>{SHARED}'),
        (5, None, None),
    ]
    pages_df = with_clashing_columns(
        create_df(spark, "page_id bigint, url string, html string", pages)
    )
    predictions = sorted(collect_tuples(identify_pages(pages_df, model)))
    assert [row[1] for row in predictions] == ["de", "fr", "de", "en", "und"]
    assert predictions[0][2] > 0.99 and predictions[-1][2] == 0


def test_filter_drops_only_documents_outside_target_languages(spark, model):
    unknown_language_rows = [
        (9, "это написано совсем другими буквами", "en", "a", 1),
        (10, "12 + 7", "en", "a", 1),
    ]
    german_row = (11, make_prose(11, 30, "de"), "de", "a", 1)
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *unknown_language_rows, german_row])
    english_rows = [*EDGE_CASE_DOCUMENTS[:4], EDGE_CASE_DOCUMENTS[-1]]
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_multiset(
        row[:5] for row in collect_tuples(filtered_df)
    ) == collect_multiset([*english_rows, german_row])
    assert collect_tuples(
        filter_by_language(docs, model, wanted=["de"]).select("doc_id")
    ) == [(11,)]


def test_model_supports_many_languages(spark):
    # Synthetic languages with disjoint four-character alphabets.
    languages = [
        "".join(letters) for letters in product("abcdefghijklmnopq", repeat=2)
    ][:260]
    rows = [
        (n, "".join(chr(0x4E00 + 4 * n + k) for k in range(4)) * 10, lang)
        for n, lang in enumerate(languages)
    ]
    docs = documents(spark, rows)
    model = fit_text_model(docs)
    assert model.languages == tuple(languages)
    assert collect_multiset(
        filter_by_language(docs, model, languages[-4:]).select("lang")
    ) == collect_multiset(zip(languages[-4:]))


def test_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    empty_model = fit_text_model(
        documents(spark, [(1, "words", None), (2, None, "en")])
    )
    assert predict_languages(spark, empty_model, [("words", "en", "a.de")]) == ["und"]
    assert filter_by_language(
        documents(spark, EDGE_CASE_DOCUMENTS), empty_model
    ).count() == len(EDGE_CASE_DOCUMENTS)
