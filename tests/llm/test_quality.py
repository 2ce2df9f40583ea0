import random
from collections import Counter

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    kept_own_columns,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from weirhouse.llm.quality import QualityRules, apply_quality_rules, with_text_metrics
from weirhouse.session import overridden
from weirhouse.storage import materialize


def measures(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force(documents):
    rng, parts = random.Random(2), ["a", "b", "é#", "<>", " ", " ", "\n", "\t", "\r\n"]
    texts = ["".join(rng.choices(parts, k=size)) for size in range(200)]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", generate_text(1, 100_000)]
    metrics_df = with_text_metrics(documents(texts).select("doc_id", "text")).drop(
        "text"
    )
    assert_rows_equal(
        metrics_df, [(doc_id, *measures(text)) for doc_id, text in enumerate(texts)]
    )


def test_removes_per_host_boilerplate_and_rejects_depleted_documents(documents):
    menu = generate_text(0, 40)
    rows = [
        (n, f"{menu} page {n}\n{generate_text(n, 80)}", None, "shop")
        for n in range(1, 11)
    ]
    rows += [(11, f" {menu.upper()}  page 0\n\n{generate_text(11, 30)}", None, "shop")]
    rows += [
        (n, f"{menu} page 1\n{generate_text(n, 30)}", None, "blog")
        for n in range(20, 30)
    ]
    results = {
        row.doc_id: row for row in apply_quality_rules(documents(rows)).collect()
    }
    assert (results[1].text, results[1].n_removed_words, results[1].kept) == (
        generate_text(1, 80),
        42,
        True,
    )
    assert results[11].text == f"\n{generate_text(11, 30)}" and results[11].depleted
    assert [doc_id for doc_id, row in results.items() if not row.kept] == [11]
    assert sum(row.n_removed_lines for row in results.values()) == 11

    lenient_df = apply_quality_rules(
        documents(rows), rules=QualityRules(max_line_share=1.0)
    )
    assert lenient_df.filter("n_removed_lines > 0").isEmpty()


def test_handles_nulls_duplicate_rows_and_conflicting_columns(documents):
    duplicate_rows = 12 * [(1, generate_text(1, 60), None, "a")]
    null_host_rows = [(None, f"menu\n{generate_text(n, 60)}") for n in range(11)]
    docs = with_conflicting_columns(
        documents([*duplicate_rows, *null_host_rows, (2, None)]), "kept", "n_words"
    )
    rows = apply_quality_rules(docs).collect()
    actual = Counter(
        (row.doc_id, row.text is None, row.n_removed_lines, row.kept) for row in rows
    )
    assert actual == {
        (1, False, 0, True): 12,
        (None, False, 1, True): 11,
        (2, True, 0, False): 1,
    }
    assert kept_own_columns(rows)


def test_selecting_only_kept_flag_avoids_python_udfs_and_text_shuffle(spark, documents):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = apply_quality_rules(materialize(documents(["a"]), "documents"))
        plan = (
            result_df.select("doc_id", "kept")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    post_shuffle, pre_shuffle = plan.split("Exchange")[:2]
    assert (
        "text#" not in post_shuffle and "text#" in pre_shuffle and "Python" not in plan
    )
