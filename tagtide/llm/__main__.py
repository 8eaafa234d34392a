"""Run a corpus operator on a dataset directory: python -m tagtide.llm --help."""

import argparse

from pyspark.sql import SparkSession

from tagtide.llm import manifest, queries
from tagtide.session import build_session, temporary_tables

COMMANDS = {
    "near-duplicates": queries.simhash_groups,
    "contamination": queries.benchmark_overlap,
    "language-model": queries.language_model_scores,
    "segmentations": queries.sampled_segmentations,
    "quality-scores": queries.quality_scores,
    "urls": queries.url_verdicts,
    "pseudonyms": queries.pseudonymised_documents,
    "shards": queries.balanced_shards,
    "secrets": queries.secret_spans,
    "quality-ledger": queries.quality_ledger,
    "rule-ablations": queries.quality_rule_ablations,
    "main-texts": queries.main_texts,
    "page-templates": queries.page_templates,
    "hard-negatives": queries.mined_negatives,
}


def _write_result(spark: SparkSession, args: argparse.Namespace) -> None:
    COMMANDS[args.command](spark, args.data).write.parquet(args.out)


def _write_manifest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the Merkle manifest of the documents and print its root hash."""
    corpus_manifest = manifest.build_manifest(
        queries.read_table(spark, args.data, "documents")
    )
    manifest.save_manifest(corpus_manifest, args.out)
    print(corpus_manifest.root)


def _write_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit the documents against a saved manifest and list any that are missing."""
    docs = queries.read_table(spark, args.data, "documents")
    saved_manifest = manifest.load_manifest(spark, args.manifest)
    manifest.audit(docs, saved_manifest).write.parquet(f"{args.out}/rows")
    manifest.find_missing_rows(docs, saved_manifest).write.parquet(
        f"{args.out}/missing"
    )


def _write_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the documents that were added, removed or changed between two saved manifests."""
    old, new = (manifest.load_manifest(spark, path) for path in (args.old, args.new))
    manifest.find_changed_keys(old, new).write.parquet(args.out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tagtide.llm")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    manifest_commands = {
        "manifest": _write_manifest,
        "audit": _write_audit,
        "changes": _write_changes,
    }
    for name, handler in (COMMANDS | manifest_commands).items():
        subparser = subparsers.add_parser(name, help=handler.__doc__.splitlines()[0])
        if handler is _write_changes:
            subparser.add_argument(
                "--old", required=True, help="the earlier manifest's folder"
            )
            subparser.add_argument(
                "--new", required=True, help="the later manifest's folder"
            )
        else:
            subparser.add_argument("--data", required=True, help="the dataset folder")
        subparser.add_argument(
            "--out", required=True, help="a new folder for the Parquet result"
        )
        subparser.set_defaults(run=_write_result if name in COMMANDS else handler)
        if handler is _write_audit:
            subparser.add_argument(
                "--manifest", required=True, help="the manifest's folder"
            )
    args = parser.parse_args(argv)
    spark = build_session(cores=args.cores)
    with temporary_tables(spark):
        args.run(spark, args)


if __name__ == "__main__":
    main()
