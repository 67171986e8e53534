"""Test cross-site boilerplate removal against exact distinct counts."""

from collections import defaultdict
from random import Random

from pyspark.sql.functions import (
    col,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sequence,
    xxhash64,
)

from coverledger.llm.documents import WHITE_SPACE
from coverledger.llm.line_dedup import remove_boilerplate_lines, find_cross_site_lines
from tests.llm.corpora import generate_edge_case_rows, documents
from tests.support import executed_plan, sort_rows, rows_of


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITE_SPACE)].add(site)
    sites_by_line[""] = set()
    for doc_id, text, site in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITE_SPACE)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), site, len(lines) - len(
            retained_lines
        )


def test_removes_lines_that_reach_min_sites(spark):
    rng, rows = Random(0), generate_edge_case_rows()
    for doc_id in range(100, 300):
        line_ids = [int(400 ** rng.random()) for _ in range(rng.randint(1, 5))]
        lines = [
            rng.choice(["line {}", " line {}\r", "Line {}", ""]).format(n)
            for n in line_ids
        ]
        rows.append((doc_id, "\n".join(lines), rng.choice([None, *"abcde"])))
    rows += [(300, "only here\nline 1\n" * 20_000, "a"), (301, "only here", "a")] * 2

    docs_df = documents(spark, rows)
    result_df = remove_boilerplate_lines(docs_df, min_sites=3)
    assert result_df.columns == [*docs_df.columns, "n_removed_lines"]
    expected = sort_rows(reference_line_dedup(rows, 3))
    assert (
        rows_of(result_df.select("doc_id", "text", "source", "n_removed_lines"))
        == expected
    )
    assert not any(
        keyword in executed_plan(result_df) for keyword in ("Python", "Arrow")
    )


def test_exact_counts_correct_hll_errors_near_threshold(spark):
    # Line n appears twice on each of n sites.
    occurrence_index = explode(sequence(lit(0), 2 * col("id") - 1)).alias("n")
    occurrences_df = spark.range(1, 400).select(
        col("id").alias("line"), occurrence_index
    )
    occurrences_df = occurrences_df.withColumn(
        "site", xxhash64("line", floor(col("n") / 2))
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", 6))
    estimates = rows_of(occurrences_df.groupBy("line").agg(estimate))
    assert any((line >= 100) != (n_sites >= 100) for line, n_sites in estimates)

    actual = rows_of(
        find_cross_site_lines(occurrences_df, min_sites=100, sketch_bits=6)
    )
    assert [line for line, _, _ in actual] == list(range(100, 400))
    assert all(line == n_sites for line, n_sites, is_exact in actual if is_exact)
    assert not any(is_exact for line, _, is_exact in actual if line > 300)


def test_spare_copies_preserves_cross_site_duplicate_documents(spark):
    duplicate_text = "A story that many sites copied.\nFooter"
    rows = [(1, duplicate_text, site) for site in "abc"] + [
        (2, "A story of its own.\nFooter", "d")
    ]
    result_df = remove_boilerplate_lines(
        documents(spark, rows), min_sites=3, spare_copies=True
    )
    assert rows_of(
        result_df.select("doc_id", "text", "n_removed_lines").distinct()
    ) == [
        (1, duplicate_text, 0),
        (2, "A story of its own.", 1),
    ]


def test_spare_copies_requires_whole_document_to_reach_min_sites(spark):
    duplicates = [
        (None, "One\nTwo", "a"),
        (1, " One\r\n\nTwo\n", "b"),
        (2, "One\nTwo", None),
    ]
    other_rows = [(3, "Two\nOne", "a"), (2, "One\nTwo\nI", "c")] + [
        (4, "One", site) for site in "aab"
    ]
    docs_df = documents(spark, duplicates + other_rows)
    result_df = remove_boilerplate_lines(docs_df, min_sites=3, spare_copies=True)
    expected = [(doc_id, text, 0) for doc_id, text, _ in duplicates]
    expected += [(3, "", 2), (2, "I", 2)] + [(4, "", 1)] * 3
    assert rows_of(result_df.select("doc_id", "text", "n_removed_lines")) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate_lines(documents(spark, [])).isEmpty()
