from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np

from landfall.llm import queries
from landfall.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_network,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    read_fixture_rows,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_rows, fixture_data_dir, physical_plan

FAST_TRAINING = TrainingConfig(steps=80, sample_rows=60)


def synthetic_languages(spark):
    common_rows = [(n, generate_text(n, 40, "abcde"), "common") for n in range(400)]
    return make_documents(
        spark,
        common_rows + [(n, generate_text(n, 40, "αβγδε"), "rare") for n in range(5)],
    )


def test_predicts_known_language_unless_text_has_no_letters(spark, rows, corpus_dir):
    predictions = queries.language_predictions(spark, corpus_dir).collect()
    assert Counter(
        (row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions
    ) == Counter(
        (
            doc_id,
            doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2,
            any(map(str.isalpha, text or "")),
        )
        for doc_id, text, *_ in rows
    )
    assert {row.lang_pred for row in predictions} <= {
        "und",
        *(row[2] for row in rows),
    } - {None}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_accuracy(spark):
    labels = {
        doc_id: lang for doc_id, _, lang, _ in read_fixture_rows("documents", "sf0.01")
    }
    held_out_rows = (
        queries.language_predictions(spark, fixture_data_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_uses_full_text_and_learns_rare_language(spark):
    network = train_language_network(synthetic_languages(spark), FAST_TRAINING)
    text = f"{generate_text(0, 2_000, 'abcde')} {generate_text(1, 3_000, 'αβγδε')}"
    rows = [(1, text, "common"), (2, "abba", "rare"), (3, "1 + 2")]
    docs = add_colliding_columns(make_documents(spark, rows), "score")
    predictions_df = identify_languages(docs, network)
    assert "Exchange" not in physical_plan(predictions_df)
    assert_colliding_columns_preserved(predictions_df)
    assert_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(1, "rare"), (2, "common"), (3, "und")],
    )


def test_training_is_independent_of_partitioning(spark):
    docs = synthetic_languages(spark)
    first, second = (
        train_language_network(df, FAST_TRAINING) for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(first.output, second.output)


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents(spark, [(1, "words")])
    predictions_df = identify_languages(docs, train_language_network(docs))
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
