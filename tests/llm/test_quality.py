from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from rallylake.llm import queries
from rallylake.llm.label_model import fit_label_model
from rallylake.llm.quality import classify_quality, drop_low_quality, fit_quality_model
from rallylake.llm.text_signals import ABSTAIN, BAD, GOOD, TextSignals
from tests.llm.corpora import documents, junk, prose


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    specificity = np.array([0.99, 0.9, 0.95, 0.7, 0.5])
    sensitivity = np.array([0.6, 0.9, 0.4, 0.8, 0.5])
    is_good = rng.random(200_000) < 0.7
    flagged = rng.random((len(is_good), 5)) < np.where(
        is_good[:, np.newaxis], 1 - specificity, sensitivity
    )
    votes = np.where(
        rng.random(flagged.shape) < 0.2, ABSTAIN, np.where(flagged, BAD, GOOD)
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.specificity == pytest.approx(specificity, abs=0.01)
    assert model.sensitivity == pytest.approx(sensitivity, abs=0.015)


def test_model_fit_on_sample_classifies_unseen_and_edge_case_rows(spark):
    rng = random.Random(4)
    corpus = [(n, junk(rng) if n % 5 == 0 else prose(rng)) for n in range(900)] + [
        (None, None),
        (900, ""),
    ]
    model = fit_quality_model(
        documents(spark, corpus, clashing=True), training_rows=500
    )

    good_texts = [prose(rng) for _ in range(40)] + [prose(rng, lines=6000), "The end."]
    bad_texts = [junk(rng) for _ in range(40)] + [None, "", " \n"]
    rows = [
        *enumerate(good_texts + bad_texts),
        (None, good_texts[0]),
        (0, good_texts[0]),
    ]
    docs_df = documents(spark, rows, clashing=True)
    predictions = classify_quality(docs_df, model).collect()
    assert len(predictions) == len(rows) and all(
        row.kept == (row.text in good_texts) for row in predictions
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.filter("kept = 'extra'").count() == len(good_texts) + 2
    )


@pytest.mark.parametrize("count", [0, 1, 60])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    rng = random.Random(5)
    docs_df = documents(spark, [(n, prose(rng)) for n in range(count)])
    assert [row.kept for row in classify_quality(docs_df).collect()] == [True] * count


def test_document_quality_query_agrees_with_held_out_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    predictions = (
        queries.document_quality(spark, medium_dir).join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.kept for row in predictions if row.quality == 1]) >= 0.99
    assert np.mean([not row.kept for row in predictions if row.quality == 0]) >= 0.9


def test_rejects_unseen_junk_patterns_and_keeps_non_latin_text(spark, medium_dir):
    rng = random.Random(6)
    model = fit_quality_model(queries.read_documents(spark, medium_dir))
    # All of these texts are synthetic.
    bad_texts = [
        " ".join(
            "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(3, 9)))
            for _ in range(200)
        ),
        "a" * 5000,
        "的" * 3000,
        " ".join(str(rng.randrange(10**6)) for _ in range(200)),
        rng.randbytes(2000).hex(),
    ]
    good_texts = [
        "今天早上俱乐部举行了一场双打比赛。四位选手都发挥得很好，观众也看得非常开心。比赛结束以后，大家一起讨论了下个月的训练计划。",
        "Сегодня утром в клубе прошёл парный турнир. Все четыре игрока выступили хорошо, и зрители остались довольны. "
        "После матча участники обсудили план тренировок на следующий месяц и решили встретиться снова в субботу, "
        "если погода будет тёплой и сухой.",
    ]
    predictions = classify_quality(
        documents(spark, list(enumerate(bad_texts + good_texts))), model
    ).collect()
    assert {row.doc_id: row.kept for row in predictions} == dict(
        enumerate([False] * 5 + [True] * 2)
    )


def test_text_signals_match_python_reference():
    rng = random.Random(7)
    texts = [
        *(rng.choice([prose, junk])(rng) for _ in range(60)),
        "",
        "12 3.5 x7 pfft",
        "ab" * 40 + " cd",
    ]
    shares = TextSignals(pa.array(texts)).shares
    for index, words in enumerate(map(str.split, texts)):
        normalized, n_words = [word.strip(".,;:").lower() for word in words], max(
            len(words), 1
        )
        expected = {
            "upper_case_words": sum(word.isupper() and len(word) > 1 for word in words)
            / n_words,
            "commonest_word": (max(Counter(normalized).values(), default=1) - 1)
            / n_words,
            "doubled_words": sum(left == right for left, right in pairwise(normalized))
            / n_words,
            "repeated_pairs": (len(normalized[1:]) - len(set(pairwise(normalized))))
            / n_words,
            "numbers": sum(word.replace(".", "").isdigit() for word in words) / n_words,
            "vowelless_words": sum(
                word[2:].isalpha() and not set(word) & set("aeiouy")
                for word in normalized
            )
            / n_words,
            "bytes_in_runs": sum(x == y for w in words for x, y in zip(w, w[12:]))
            / max(sum(map(len, words)), 1),
        }
        assert {name: shares[name][index] for name in expected} == pytest.approx(
            expected
        )
