"""Test the queries against brute force and on empty tables, and the pipeline on synthetic cases."""

import html
import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from forecourt.llm import queries, sql
from forecourt.llm.tables import read_corpus
from forecourt.sources.workspace import stage
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.llm.test_url_filter import log_likelihood
from tests.support import (
    assert_same_rows,
    read_records,
    rows,
    run_cases_concurrently,
    run_sql,
)

SQL_BY_QUERY = {
    queries.nearest_vectors: sql.NEAREST_VECTORS,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
    queries.benchmark_leaks: sql.BENCHMARK_LEAKS,
    queries.filter_interactions: sql.FILTER_INTERACTIONS,
    queries.infilling_digests: sql.INFILLING_DIGESTS,
}
QUERIES = [
    *SQL_BY_QUERY,
    queries.mixed_sources,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.license_findings,
    queries.simhash_groups,
    queries.main_texts,
    queries.token_digests,
    queries.secret_findings,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    corpus_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    return run_cases_concurrently(
        lambda query: query(spark, corpus_dir).collect(), reversed(QUERIES)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(empty_results, query):
    assert empty_results[query].result() == []


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_root, query):
    result_df = query(spark, str(data_root / "sf0.01"))
    columns, expected = run_sql(SQL_BY_QUERY[query], data_root / "sf0.01")
    assert result_df.columns == columns and expected
    assert_same_rows(result_df.collect(), expected)


@pytest.fixture(scope="module")
def texts(data_root) -> dict[int, str]:
    records = read_records(data_root / "sf0.01", "documents")
    return dict(sorted((record["doc_id"], record["text"] or "") for record in records))


def test_simhash_groups_match_all_pairs_comparison(spark, data_root, texts):
    def compute_simhash(text):
        words = text.encode().lower().split()
        starts = range(max(len(words) - 3, 1) if words else 0)
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
        bits = (
            np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
        )
        return sum(
            1 << bit
            for bit, ones in enumerate(bits.sum(axis=0))
            if 2 * ones > len(hashes)
        )

    fingerprints = np.array([*map(compute_simhash, texts.values())], np.uint64)
    labels = np.array([*texts])
    left, right = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    )
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
    result_df = queries.simhash_groups(spark, str(data_root / "sf0.01"))
    assert rows(result_df) == list(
        zip(texts, map("{:016x}".format, fingerprints), labels)
    )


def test_token_digests_match_full_text_encoding(spark, data_root, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    encoded = tokenizer.encode_batch([*texts.values()], add_special_tokens=False)
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encoded]
    expected = zip(
        texts, np.cumsum([0, *map(len, ids)]), map(len, ids), map(crc32, ids)
    )
    assert rows(queries.token_digests(spark, str(data_root / "sf0.01"))) == list(
        expected
    )


def test_repeated_passages_match_brute_force_dedup(spark, data_root, texts):
    expected = [
        (
            doc_id,
            n_removed + len(kept_words),
            n_removed,
            sha256(b" ".join(kept_words)).hexdigest(),
        )
        for doc_id, n_removed, kept_words in brute_force_dedup(
            [(n, t.encode()) for n, t in texts.items()], 13
        )
    ]
    assert rows(queries.repeated_passages(spark, str(data_root / "sf0.01"))) == expected


def test_url_verdicts_match_reference_rules_and_ngram_scores(spark, data_root):
    pages = read_records(data_root / "sf0.01", "pages")
    expected_matches = {}
    urls_by_verdict = defaultdict(list)
    for page in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            r for r in queries.URL_RULES if f".{host.lower()}".endswith(f".{r.host}")
        ]
        if matching_rules := [r for r in matching_rules if path.startswith(r.path)]:
            rule = max(matching_rules, key=lambda r: len(r.name))
            expected_matches[page["page_id"]] = (rule.name, rule.verdict)
            urls_by_verdict[rule.verdict].append(
                page["url"].partition("://")[2].lower()
            )

    actual = queries.url_verdicts(spark, str(data_root / "sf0.01")).collect()
    assert {
        row.page_id: (row.rule, row.verdict) for row in actual if row.rule
    } == expected_matches
    verdicts_by_score = [
        row.verdict for row in sorted(actual, key=lambda row: row.score) if not row.rule
    ]
    assert verdicts_by_score == sorted(verdicts_by_score)
    scores = {row.page_id: row.score for row in actual}
    for page in pages[::25]:
        text = page["url"].partition("://")[2].lower()
        block_score, allow_score = (
            log_likelihood(urls_by_verdict[verdict], text)
            for verdict in ("block", "allow")
        )
        assert scores[page["page_id"]] == pytest.approx(block_score - allow_score)


def test_mixed_sources_match_hierarchical_budget_allocation(spark, data_root):
    domain_by_source = {
        source: domain
        for domain, sources in queries.DOMAIN_SOURCES.items()
        for source in sources
    }
    documents = [
        (
            domain_by_source.get(r["source"], "web"),
            r["lang"],
            r["source"],
            r["doc_id"],
            n_tokens,
        )
        for r in read_records(data_root / "sf0.01", "documents")
        if (n_tokens := len((r["text"] or "").encode().split()))
    ]
    weights = [queries.DOMAIN_WEIGHTS, queries.LANGUAGE_WEIGHTS, defaultdict(lambda: 1)]

    def compute_sort_key(epoch, doc_id):
        digest = 42
        for value in (np.int32(42), np.int32(epoch), np.int64(doc_id)):
            digest = xxh64_intdigest(value.tobytes(), digest)
        return digest ^ 1 << 63

    def iter_remaining_budgets(docs, budget, depth=0):
        """Yield each (doc_id, epoch) with the token budget remaining in its leaf before it is sampled."""
        if depth == 3:
            for epoch in (0, 1):
                for *_, doc_id, n_tokens in sorted(
                    docs, key=lambda d: compute_sort_key(epoch, d[3])
                ):
                    yield (doc_id, epoch), budget
                    budget -= n_tokens
            return
        capacity = Counter()
        level_weights = weights[depth]
        for doc in docs:
            capacity[doc[depth]] += 2 * doc[4]
        groups = sorted(
            capacity, key=lambda group: capacity[group] / level_weights[group]
        )
        for i, group in enumerate(groups):
            allocation = min(
                capacity[group],
                budget
                * level_weights[group]
                / sum(level_weights[g] for g in groups[i:]),
            )
            budget -= allocation
            yield from iter_remaining_budgets(
                [d for d in docs if d[depth] == group], allocation, depth + 1
            )

    remaining = dict(
        iter_remaining_budgets(documents, 0.7 * sum(doc[4] for doc in documents))
    )
    actual = rows(
        queries.mixed_sources(spark, str(data_root / "sf0.01"))["doc_id", "epoch"]
    )
    # Allow a tolerance because budgets are rounded to whole tokens at each of the three levels.
    required, allowed = (
        {key for key in remaining if remaining[key] > tolerance}
        for tolerance in (3, -3)
    )
    assert required <= set(actual) <= allowed and len(actual) == len(set(actual)) > 500


def test_write_tokens_writes_epochs_sequentially_in_distinct_shuffled_orders(spark):
    records = [(n, f"text {n}") for n in range(40)]
    written_df = corpus_pipeline.write_tokens(
        spark, table(spark, records + records[:20]), ""
    )
    ids = [row.doc_id for row in written_df.orderBy("start").collect()]
    first_epoch, second_epoch = ids[:40], ids[40:]
    assert sorted(first_epoch) == [*range(40)] != first_epoch and sorted(
        second_epoch
    ) == [*range(20)]
    assert second_epoch != [doc_id for doc_id in first_epoch if doc_id < 20]


def test_main_texts_match_article_blocks(spark, data_root):
    def extract_article_text(page_html):
        article_html = "".join(
            re.findall("<article>(.*)</article>", page_html or "", re.DOTALL)
        )
        blocks = re.split("</?(?:h1|p|br)>", article_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_records(data_root / "sf0.1", "pages")
    result_df = queries.main_texts(spark, str(data_root / "sf0.1"))["page_id", "text"]
    assert dict(result_df.collect()) == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }


def test_each_stage_drops_target_rows_and_keeps_edge_cases(spark, tmp_path):
    # "grobnak" is an insult made up for this test.
    clean = [(n, prose(n, 60, 400), "en", f"src{n % 12}") for n in range(150)]
    toxic = [(n, f"{prose(n, 60, 400)} grobnak", "en", "src0") for n in range(200, 250)]
    question = prose(900, 20)
    long_text = prose(901, 100_000, 400)
    edge_cases = [(300, None), (301, long_text), (None, prose(902, 60, 400))]
    duplicates = [clean[0], (400, clean[1][1]), (401, ""), (402, f"{long_text} w1")]
    contaminated = (500, f"{prose(903, 500, 400)} {question}")
    labels = [(row[0], 1, int(row in toxic)) for row in clean + toxic[:40]]
    records = [*clean, *toxic, *edge_cases, *duplicates, contaminated]
    corpus_dir = write_corpus(
        tmp_path, documents=records, labels=labels, benchmark=[(1, question)]
    )

    docs = input_df = with_conflicting_columns(
        read_corpus(spark, corpus_dir, "documents")
    )
    ids_by_stage = []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns and preserves_conflicting_columns(
            docs.collect()
        )
        docs = stage(stage_fn(spark, docs, corpus_dir))
        ids_by_stage.append(sorted((row.doc_id for row in docs.collect()), key=str))

    expected = [
        [*clean, *edge_cases, *duplicates, contaminated],
        [*clean, *edge_cases, contaminated],
        [*clean, *edge_cases],
    ]
    assert ids_by_stage[:3] == [
        sorted((row[0] for row in stage_rows), key=str) for stage_rows in expected
    ]
    assert (
        set() < set(ids_by_stage[3]) <= set(ids_by_stage[2]) - {300}
        and ids_by_stage[4] == ids_by_stage[3]
    )
