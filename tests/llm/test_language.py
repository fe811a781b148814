import zlib

import pytest

from plinth.llm import jobs
from plinth.llm.language import identify_languages, train_language_model
from tests.llm.support import frame, make_edge_case_documents


def test_held_out_accuracy(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = (
        jobs.identify_languages(spark, data_dir)
        .join(jobs.load(spark, data_dir).select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, sample_documents):
    rows = [
        (doc_id, text, "leak" if zlib.crc32(str(doc_id).encode()) % 5 == 0 else lang)
        for doc_id, text, lang, _ in sample_documents
    ]
    frame(spark, [*rows, (None, "xqz xqz", "leak")], clashing=False).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        jobs.identify_languages(spark, str(tmp_path))
        .filter("lang_pred = 'leak' OR held_out IS NULL")
        .count()
        == 0
    )


def test_detects_language_proportions_in_multilingual_documents(
    spark, sample_documents
):
    model = train_language_model(frame(spark, sample_documents[::2]))
    held_out_texts = {
        lang: " ".join(row[1] for row in sample_documents[1::2] if row[2] == lang)
        for lang in ("en", "de", "fr")
    }
    mixes = [{"en": 1.0}, {"de": 0.7, "fr": 0.3}, {"fr": 0.5, "en": 0.3, "de": 0.2}]
    texts = [
        " ".join(
            held_out_texts[lang][: int(5000 * fraction)]
            for lang, fraction in mix.items()
        )
        for mix in mixes
    ]
    for row, mix in zip(
        identify_languages(frame(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect(),
        mixes,
    ):
        assert dict(row.languages) == pytest.approx(mix, abs=0.05)
        assert (row.lang_pred, row.score) == (
            next(iter(mix)),
            pytest.approx(max(mix.values()), abs=0.05),
        )


def test_edge_cases_ties_and_empty_input(spark):
    rows = [*make_edge_case_documents(), (1, "12 + 3 = 15 ́", "digits")]
    docs_df = frame(spark, rows)
    empty_df = frame(spark, [])
    model = train_language_model(docs_df)
    assert model.languages == ["en"]
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == len(rows)
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(doc_id, 0) for doc_id in (9001, 9002, 9003, None, 1)}
    tied_model = train_language_model(
        frame(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert identify_languages(frame(spark, [(1, "text")]), tied_model).first()[1:3] == (
        "a",
        0.5,
    )
    assert {
        row.lang_pred
        for row in identify_languages(docs_df, train_language_model(empty_df)).collect()
    } == {"und"}
    assert identify_languages(empty_df, model).count() == 0
