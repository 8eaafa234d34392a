"""Queries that run each corpus operator on a dataset folder with its production settings.

The folder contains `documents.parquet` (doc_id, text, lang, source, n_chars), `benchmark.parquet`
(item_id, text), `pages.parquet` (page_id, url, html) and `embeddings.parquet` (vec_id, embedding,
label).
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from tagtide.llm import (
    decontamination,
    extraction,
    hard_negatives,
    language_model,
    manifest,
    pii,
    quality_classifier,
    quality_rules,
    secret_scan,
    segmentation,
    sharding,
    simhash,
    templates,
    url_filter,
)
from tagtide.llm.columns import null_to_empty
from tagtide.llm.lattice import Vocabulary
from tagtide.session import broadcast_if_small, materialize

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
N_SHARDS = 40
VECTOR_SCALE, ROWS_PER_ANCHOR = 256, 100
PIECE_MODEL = "piece_bpe_32k.model"
SECRET_CONFIG_KEY = "spark.tagtide.pseudonym.secret"
URL_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)

_DEMO_SECRET = "public secret, for trial runs only"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_piece_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the SentencePiece vocabulary from `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return segmentation.load_vocabulary(os.path.join(folder, PIECE_MODEL))


def get_pseudonym_secret(spark: SparkSession) -> bytes:
    """Read SECRET_CONFIG_KEY. If unset, use a public secret that lets anyone reverse pseudonyms."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if secret is None:
        log.warning("%s is not set: pseudonyms use a public secret", SECRET_CONFIG_KEY)
        return _DEMO_SECRET.encode()
    if not secret.strip():
        raise ValueError(f"{SECRET_CONFIG_KEY} is set but empty")
    return secret.encode()


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_texts(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams, and summarize the matching items."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(
        _read_texts(spark, folder), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained on 80% of the corpus.

    Documents with a null id are in neither the training set nor the held-out set.
    """
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = _read_texts(spark, folder).withColumn("held_out", fold == 1)
    model = language_model.train(docs.filter("NOT held_out"))
    scored = language_model.with_score(docs, model, baseline=True)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document, with a round-trip check."""
    return segmentation.sample_segmentations(
        _read_texts(spark, folder), load_piece_vocabulary()
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a weakly supervised quality classifier trained on the corpus."""
    docs = _read_texts(spark, folder)
    return quality_classifier.classify(docs, quality_classifier.train(docs)).drop(
        "text"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict from URL_RULES, falling back to its host's link graph trust.

    `family_trust` and `family_distrust` do not affect the verdict. They are the scores with an
    extra link from every subdomain to its parent, which helps find hosts related to blocked ones.
    """
    pages = read_table(spark, folder, "pages")
    urls = pages.select("page_id", "url")
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(inline(rule_structs)).toDF("verdict", "host", "path")
    links = materialize(url_filter.build_host_links(pages))
    seeds = materialize(
        url_filter.build_seeds_from_rules(url_filter.match_rules(urls, rules))
    )
    domain_trust = url_filter.propagate_trust(
        links.union(url_filter.build_domain_links(urls)), seeds
    )
    domain_trust_columns = ["family_trust", "family_distrust"]
    return (
        url_filter.filter_urls(urls, rules, links, seeds)
        .join(
            broadcast_if_small(domain_trust.toDF("host", *domain_trust_columns)),
            "host",
            "left",
        )
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            "trust",
            "distrust",
            *domain_trust_columns,
        )
        .fillna(0.0, domain_trust_columns)
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and report their spans."""
    pseudonymised = pii.pseudonymise(
        _read_texts(spark, folder), get_pseudonym_secret(spark)
    )
    return pseudonymised.withColumn("n_replaced", size("pii_spans").cast("long"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of N_SHARDS shards of nearly equal byte size."""
    doc_sizes = _read_texts(spark, folder).select(
        "doc_id",
        sharding.estimate_row_size().alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
    )
    assignments = sharding.assign_shards(
        doc_sizes, N_SHARDS, col("size"), ["doc_id", "text_crc32"]
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's secrets: counts and a digest of strong findings, and all spans.

    A strong finding spans its whole match, so the span of an assignment starts at its name.
    """
    strong_findings = F.filter("findings", lambda finding: finding["strong"])

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return secret_scan.find_secrets(
        _read_texts(spark, folder), whole_matches=True
    ).select(
        "doc_id",
        *(
            count_findings(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(format_spans(strong_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def _materialize_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        quality_rules.build_ledger(_read_texts(spark, folder)).drop("text")
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and basic and standard policy results."""
    policy_results = quality_rules.apply_policy(
        _materialize_ledger(spark, folder), quality_rules.STANDARD
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (~quality_rules.passes_policy(quality_rules.BASIC)).alias(
        "base_failed"
    )
    return policy_results.select(
        "doc_id", *metric_columns, base_failed, "kept", "failure_bits", "policy_version"
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Report each quality rule's failures and the effect of toggling it in the standard policy."""
    return quality_rules.compute_rule_ablations(
        _materialize_ledger(spark, folder), quality_rules.STANDARD
    )


def source_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's document count and Merkle subroot, along with the corpus root."""
    corpus_manifest = manifest.build_manifest(read_table(spark, folder, "documents"))
    groups = corpus_manifest.groups.selectExpr(
        "group AS source", "size AS n_documents", "subroot"
    )
    return groups.withColumn("root", lit(corpus_manifest.root).cast("string"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing its host's template boilerplate."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extraction.extract_main_text(pages).withColumn(
        "n_chars", length("text").cast("long")
    )


def page_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens of each host's page template, with their nested classes and slots."""
    return templates.infer_templates(read_table(spark, folder, "pages"))


def mine_sample_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine five hard negatives for each of the top five positives of every 100th row."""
    quantised = embeddings.withColumn(
        "embedding", hard_negatives.quantise("embedding", VECTOR_SCALE)
    )
    return hard_negatives.mine_hard_negatives(
        quantised, col("vec_id") % ROWS_PER_ANCHOR == 0
    )


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return (anchor, positive, hard negative) triplets from the labeled embeddings."""
    return mine_sample_negatives(read_table(spark, folder, "embeddings"))
