"""Tests comparing phrase search in the positional index with a brute-force n-gram scan."""

import random
import re

import pytest

from ordermill.llm import cross_checks, queries
from ordermill.llm.decontamination import measure_contamination, drop_contaminated
from ordermill.llm.postings import PositionalIndex
from tests.building import collect_sorted, table
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    ascii_lower,
    make_documents,
    sorted_rows,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def make_benchmark(spark, items):
    return with_colliding_columns(table(spark, "item_id long, text string", items))


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[
                        words[start : start + length]
                    ] - {None}
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids
        ), 0 < len(words) <= 20 * len(matched_positions)


def test_injected_overlaps_and_edge_cases_match_brute_force(spark, as_if_large):
    rng = random.Random(2)
    long_item_words = random_text(rng, 30).split()
    short_text = "Über the moon"
    null_id_text = random_text(rng, 13)
    items = [
        (10, " ".join(long_item_words)),
        (9, short_text),
        (9, short_text),
        (2, short_text),
        (3, None),
        (4, "?!"),
    ]
    items.append((None, null_id_text))
    texts = [
        ", ".join(long_item_words).upper(),
        " ".join(long_item_words[:12]),
        f"{random_text(rng, 247)} {' '.join(long_item_words[5:18])}",
        f"{random_text(rng, 248)} {' '.join(long_item_words[5:18])}",
        f"{short_text.upper()} {short_text.lower()} {short_text}",
        " ".join(long_item_words[:6] + ["other"] + long_item_words[7:14]),
        null_id_text,
        *[" ".join(long_item_words)] * 30,
    ]
    rows = [*enumerate(texts), (None, short_text), (0, texts[0]), *edge_case_rows()]
    result_df = measure_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert collect_sorted(result_df, *COLUMNS) == sorted_rows(
        brute_force_contamination(rows, items, 13)
    )


def test_texts_without_rare_terms_match_brute_force(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(150))))
        for doc_id in range(30)
    ]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(4, 9))))
        for item_id in range(6)
    ]
    result_df = measure_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), window=6
    )
    assert collect_sorted(result_df, *COLUMNS) == sorted_rows(
        brute_force_contamination(rows, items, 6)
    )


def test_proximity_matches_report_distance(spark):
    texts = [
        "a b c d",
        "x a b x c d",
        "a c b d",
        "a b x x c d",
        "a b x x x c d",
        "b c d",
    ]
    zone_boundary_text = "x " * 62 + "a x b c d"
    index = PositionalIndex.build(
        make_documents(spark, enumerate([*texts, zone_boundary_text]))
    )
    matches_df = index.find(
        table(spark, "phrase array<string>", [(list("abcd"),)]), slop=2
    )
    expected = [(0, 0, 0), (1, 1, 1), (2, 0, 1), (3, 0, 2), (6, 62, 1)]
    assert collect_sorted(matches_df, "doc.id", "start", "distance") == expected


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = make_documents(
        spark, [(1, "the answer"), (1, "clean"), (None, "The answer!"), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [(1, "the answer")]))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == [(None, None), (1, "clean")]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    result_df = measure_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert collect_sorted(result_df, *COLUMNS) == [(1, 1, 0, [], False)] * len(rows)


def test_benchmark_overlap_matches_reference_sql(spark, tiny_data):
    result_df = queries.benchmark_overlap(spark, tiny_data)
    assert_matches_sql(result_df, tiny_data, cross_checks.BENCHMARK_OVERLAP_SQL)
