"""Check each corpus job against a SQL or brute-force reference on sample, edge-case and empty data."""

import hashlib
import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

from railstar.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, prose, write_corpus
from tests.support import get_physical_plan, collect_row_counts

# The credentials and PII in these texts are synthetic test data.
SENSITIVE_TEXTS = [
    '😀 PassWord = \'abcdefghijkl\' token:short API_KEY":"0123456789abcdef0123"',
    "ſecret=abcdefghijklm",
    "AKIA0123456789ABCD AKIA0123456789ABC secret=token=abcdefghijklmnop 0123456789abcde",
    "é a@b.example@c.example a@nodot 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.255 1.2.3.4@x.example",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and +1 (202) 555-0100 or +12 345, +4111111111111111",
]
URLS = [
    *(
        None,
        "",
        "no scheme.org/",
        "://",
        "http://org",
        "http://org/",
        "x://EXAMPLE.org/es/a?b#c",
    ),
    *(
        "http://notexample.org/es/",
        "http://a.b.example.org/en/12",
        "http://example.org/EN/1",
    ),
    *(
        "http://a.com/de/?u=http://b.org/",
        "http://a.com?x/de/",
        "http://example.org:80/es/",
    ),
    *(
        "http://m.casino-x.example.com/en/",
        "http://casino-x.example.com/fr/",
        "http://Ä.com/de/",
    ),
    *(
        "http://roads.example.net/",
        "http://ads.example.net",
        "http://a.com/de",
        "http://a.com/de/",
    ),
]


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    rng = random.Random(1)
    texts = (
        EDGE_CASE_TEXTS
        + SENSITIVE_TEXTS
        + [prose(seed, 40 + 7 * seed) for seed in range(30)]
    )
    texts += [
        texts[-1],
        texts[-1].upper(),
        *(replace_random_words(texts[-1], n, n) for n in range(1, 8)),
    ]
    vectors = [[rng.randint(-2, 2) / 3 for _ in range(3)] for _ in range(260)]
    vectors[50], vectors[100], vectors[7] = (
        None,
        [1.0, None, 1.0],
        [float("nan"), 1.0, 1.0],
    )
    vectors[150], vectors[200] = [float("-inf"), 1.0, 1.0], [0.0, 0.0, 0.0]
    return write_corpus(tmp_path_factory.mktemp("corpus"), texts, vectors, URLS + URLS)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="module")
def sample_corpus(data_root):
    return f"{data_root}/sf0.001"


def expected_from_sql(sql):
    def compute_expected(folder):
        with duckdb.connect() as conn:
            for name in ("documents", "embeddings", "pages"):
                conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
            return conn.sql(sql).fetchall()

    return compute_expected


def read_texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def cut_texts(folder):
    texts = read_texts(folder)
    return zip(texts, brute_force.without_repeated_runs(texts.values(), 3, 200, 10))


def token_digests(folder):
    for doc_id, text in read_texts(folder).items():
        ids = brute_force.multilingual_encoder()(text or "")
        yield doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or "")


def stored_tokens(folder):
    start = 0
    for doc_id, text in read_texts(folder).items():
        ids = [*brute_force.library_encoder()(text), 0]
        yield doc_id, start, len(ids), zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in ids)
        )
        start += len(ids)


def pieces(folder):
    for doc_id, _, length, _ in stored_tokens(folder):
        yield from (
            (doc_id, offset, min(length - offset, 8192))
            for offset in range(0, length, 8192)
        )


def expected_span_digests(rules):
    def compute_expected(folder):
        for doc_id, text in read_texts(folder).items():
            spans = brute_force.find_pattern_spans(text, rules)
            counts = Counter(kind for kind, _, _ in spans)
            serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
            yield doc_id, *(counts[kind] for kind in rules), sha256(serialized_spans)

    return compute_expected


EXPECTED = {
    queries.nearest_embeddings: (
        "query_id:bigint rank:int vec_id:bigint score:bigint",
        expected_from_sql(queries_sql.NEAREST_EMBEDDINGS),
    ),
    queries.line_dedup: ("doc_id:bigint text:string", cut_texts),
    queries.near_dedup: (
        "doc_id:bigint n_shingles:bigint component_id:bigint kept:boolean",
        expected_from_sql(queries_sql.NEAR_DUPLICATE_GROUPS),
    ),
    queries.quality_rules: (
        "doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint "
        "n_repeat_words:bigint base_failed:boolean",
        expected_from_sql(queries_sql.QUALITY_COUNTS),
    ),
    queries.bpe_round_trip: (
        "doc_id:bigint n_tokens:bigint ids_sha256:string decoded_sha256:string",
        token_digests,
    ),
    queries.secret_scan: (
        "doc_id:bigint n_assign:bigint n_access:bigint n_hex:bigint base_sha256:string",
        expected_span_digests(brute_force.SECRET_RULES),
    ),
    queries.url_filter: (
        "page_id:bigint host:string path:string rule:string verdict:string blocklisted_as:string",
        expected_from_sql(queries_sql.URL_VERDICTS),
    ),
    queries.sequence_packing: (
        "doc_id:bigint doc_offset:bigint n_tokens:bigint",
        pieces,
    ),
    queries.token_files: (
        "doc_id:bigint start:bigint n_tokens:bigint ids_crc32:bigint",
        stored_tokens,
    ),
    queries.pii_scan: (
        "doc_id:bigint n_email:bigint n_ip:bigint n_card:bigint n_phone:bigint base_sha256:string",
        expected_span_digests(brute_force.PII_RULES),
    ),
}


def check(spark, job, folder):
    schema_spec, compute_expected = EXPECTED[job]
    columns = [tuple(column.split(":")) for column in schema_spec.split()]
    result_df = job(spark, folder)
    assert result_df.dtypes[: len(columns)] == columns
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Cartesian", "NestedLoop")
    )
    assert collect_row_counts(result_df, *dict(columns)) == Counter(
        compute_expected(folder)
    )


@pytest.fixture(scope="module")
def corpus_checks(spark, request):
    """Run the selected test cases concurrently, since each mostly waits on small Spark jobs."""

    def submit_check(pool, job, tables):
        return pool.submit(
            check, spark, job, request.getfixturevalue(f"{tables}_corpus")
        )

    cases = [
        item for item in request.session.items if "corpus_checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: submit_check(pool, **case.callspec.params) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list(EXPECTED))
@pytest.mark.parametrize("tables", ["awkward", "empty", "sample"])
def test_job_returns_expected_rows(corpus_checks, request, tables, job):
    corpus_checks[request.node].result()
