"""Language identification tests: held-out accuracy, and how each type of evidence affects ambiguous text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count, crc32, expr, max_by

from patronage.llm import jobs, language
from patronage.llm.corpus import read_table
from patronage.operators.columns import create_local_df
from tests.llm.samples import collect_by_key, make_pages_df, prose

# Two synthetic languages that share only the word "ab".
SYLLABLES = {"de": "sch ung zu keit", "fr": "eau oi ment què"}
AMBIGUOUS_TEXT = "ab"


def generate_text_in_language(lang: str, seed: int = 0) -> str:
    return prose(seed, 80, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang.upper(), f"{generate_text_in_language(lang, seed)} {AMBIGUOUS_TEXT}")
        for lang in SYLLABLES
        for seed in range(1, 9)
    ]
    invalid_rows = [(None, "no label"), ("de", None), ("xx", "123"), ("und", "unknown")]
    return language.TrigramLanguageModel.train(
        create_local_df(spark, rows + invalid_rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    german = generate_text_in_language("de")
    french = generate_text_in_language("fr")
    rows = [
        (1, "http://one.example.com/", f'<html lang="de-AT"><p>{AMBIGUOUS_TEXT}'),
        (
            2,
            "http://two.example.com/",
            f"<meta content=fr_FR property='og:locale'>{AMBIGUOUS_TEXT}",
        ),
        (3, "https://user@shop.example.de:8080/a.fr", AMBIGUOUS_TEXT),
        (4, "https://example.fr?x=.de", AMBIGUOUS_TEXT),
        *((10 + n, f"http://a.blogs.test/{n}", german) for n in range(10)),
        *((20 + n, f"http://b.blogs.test/{n}", french) for n in range(40)),
        *((60 + n, f"http://a.news.test/{n}", german) for n in range(10)),
        (5, "http://a.blogs.test/", AMBIGUOUS_TEXT),
        (6, "http://new.blogs.test/", AMBIGUOUS_TEXT),
        (7, "http://new.news.test/", AMBIGUOUS_TEXT),
        (
            8,
            "http://b.blogs.test/",
            f"<html lang=fr><script>{french * 3}</script>{german}",
        ),
        (9, None, "<html lang=de>это совсем другой язык, которого модель не знает"),
        (100, None, None),
        (100, None, None),
        (None, "http://a.news.test/", german),
    ]
    return collect_by_key(
        language.identify_languages(
            language.build_page_evidence(make_pages_df(spark, rows)), "page_id", model
        )
    )


def test_markup_and_tld_resolve_ambiguous_text(verdicts):
    assert [verdicts[page_id].language for page_id in (1, 2, 3, 4)] == [
        "de",
        "fr",
        "de",
        "fr",
    ]
    assert len({verdicts[page_id].text_language for page_id in range(1, 8)}) == 1


def test_host_prior_outweighs_domain_and_new_host_falls_back_to_domain(verdicts):
    assert [verdicts[page_id].language for page_id in (5, 6, 7)] == ["de", "fr", "de"]


def test_unambiguous_text_overrides_other_evidence(verdicts):
    assert (verdicts[8].language, verdicts[8].accepted) == ("de", True) and verdicts[
        8
    ].confidence > 0.999
    assert (verdicts[9].language, verdicts[9].accepted) == ("und", False)
    assert verdicts[100][1:] == ("und", 0.0, False, "und") and None not in verdicts


def test_posterior_matches_manual_calculation(spark, model):
    rows = [
        (1, AMBIGUOUS_TEXT, "fr", "a.site.de"),
        (2, "ab zu", None, "a.site.de"),
        (3, "ab oi", "zz", "b.site.de"),
    ]
    evidence_df = create_local_df(
        spark, rows, "id bigint, text string, declared string, address string"
    )

    def normalize(weights):
        return weights / weights.sum()

    likelihoods = np.exp(model.log_likelihoods(pa.array([row[1] for row in rows]))[0])
    page_probs, same_host_probs, same_domain_probs = map(
        normalize, likelihoods * [[1, 20, 1], [1, 1, 1], [1, 1, 1]]
    )
    prior = normalize(
        same_host_probs
        + 5 * normalize(same_domain_probs + 5 * normalize(np.array([10, 1, 1])))
    )
    expected = normalize(page_probs * (0.99 * prior + 0.01 / 3))
    prediction = collect_by_key(language.identify_languages(evidence_df, "id", model))[
        1
    ]
    assert model.hypotheses == ["de", "fr", "und"]
    assert prediction.language == model.hypotheses[expected.argmax()]
    assert prediction.confidence == pytest.approx(expected.max())


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    is_held_out = crc32("text") % 2 == 0
    model = language.TrigramLanguageModel.train(docs_df.filter(~is_held_out))
    predictions_df = language.identify_languages(
        language.build_document_evidence(docs_df.filter(is_held_out)), "doc_id", model
    )
    assert (
        predictions_df.join(docs_df, "doc_id")
        .agg(expr("avg(int(accepted AND language = lang))"))
        .first()[0]
        > 0.99
    )


def test_rejects_unseen_latin_script_languages_but_accepts_mixed_and_noisy_text(
    spark, medium_dir
):
    docs_df = read_table(spark, medium_dir, "documents")
    known_samples = [
        text[:300]
        for _, text in sorted(
            docs_df.groupBy("lang").agg(max_by("text", "n_chars")).collect()
        )
    ]
    # The Dutch and Portuguese sentences and the token value are synthetic test data.
    unseen_language_texts = [
        "De mensen eten in de tuin en de heren drinken er een biertje, en dan gaan ze naar het station. "
        * 3,
        "O menino que estava doente comeu a sopa quente com os amigos da escola, e depois foi para casa. "
        * 3,
    ]
    known_language_texts = [
        *known_samples,
        " ".join(known_samples),
        f"{known_samples[1][:60]} token = 0a1b2c3d4e5f6abc7def8fed9cba0ffee1dd",
    ]
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in enumerate(unseen_language_texts + known_language_texts)
    ]
    evidence_df = create_local_df(
        spark, rows, "id bigint, text string, declared string, address string"
    )
    predictions = collect_by_key(
        language.identify_languages(
            evidence_df, "id", language.TrigramLanguageModel.train(docs_df)
        )
    )
    assert [predictions[doc_id].language for doc_id in (0, 1)] == ["und", "und"]
    assert {doc_id for doc_id, row in predictions.items() if not row.accepted} == {0, 1}


def test_job_covers_documents_and_pages(spark, small_dir):
    counts = (
        jobs.corpus_languages(spark, small_dir)
        .agg(count("doc_id"), count("page_id"))
        .first()
    )
    assert list(counts) == [
        read_table(spark, small_dir, name).count() for name in ("documents", "pages")
    ]


def test_edge_case_rows_are_undetermined_without_training_labels(odd_docs, odd_texts):
    untrained_model = language.TrigramLanguageModel.train(odd_docs)
    predictions = collect_by_key(
        language.identify_languages(
            language.build_document_evidence(odd_docs), "doc_id", untrained_model
        )
    )
    assert predictions.keys() == odd_texts.keys()
    assert {(row.language, row.accepted) for row in predictions.values()} == {
        ("und", False)
    }


def test_empty_input(no_docs, model):
    assert (
        language.identify_languages(
            language.build_document_evidence(no_docs), "doc_id", model
        ).collect()
        == []
    )
