"""Prepare a text corpus for training. Each command reads Parquet tables and writes to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from obsflow import workspace
from obsflow.llm import language, mixing
from obsflow.llm.exact_dedup import drop_exact_duplicates
from obsflow.llm.jaccard_join import drop_near_duplicates
from obsflow.llm.packing import assemble_sequences, pack_documents
from obsflow.llm.segment_search import METRICS, search_top_k
from obsflow.llm.substring_dedup import remove_repeats
from obsflow.llm.toxicity import fit_toxicity
from obsflow.llm.url_filter import apply_url_rules
from obsflow.llm.warc import convert_arc_to_warc
from obsflow.session import build_session

DOCUMENTS_HELP = "table of doc_id and text"
VECTORS_HELP = "table of vec_id and embedding"


def convert_arc(spark: SparkSession, args: Namespace) -> None:
    """Convert ARC files to WARC files, storing equal payloads once."""
    convert_arc_to_warc(spark, args.archives, args.output)


def filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Allow or block every page, by its own URL or those of its aliases."""
    redirects = spark.read.parquet(args.redirects) if args.redirects else None
    apply_url_rules(
        spark.read.parquet(args.pages), spark.read.parquet(args.rules), redirects
    ).write.parquet(args.output)


def keep_languages(spark: SparkSession, args: Namespace) -> None:
    """Learn languages from examples, and keep the documents that are written in the wanted ones."""
    profiles = language.fit_languages(spark.read.parquet(args.examples))
    language.keep_languages(
        spark.read.parquet(args.docs), profiles, args.languages
    ).write.parquet(args.output)


def score_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Learn from the labelled documents, and add to every document its probability of being toxic."""
    docs = spark.read.parquet(args.docs)
    fit_toxicity(docs, spark.read.parquet(args.labels)).score(docs).write.parquet(
        args.output
    )


def drop_copies(spark: SparkSession, args: Namespace) -> None:
    """Keep one document of each group of identical texts."""
    drop_exact_duplicates(spark.read.parquet(args.docs)).write.parquet(args.output)


def drop_near_copies(spark: SparkSession, args: Namespace) -> None:
    """Keep one document of each group of similar texts."""
    drop_near_duplicates(
        spark.read.parquet(args.docs), args.threshold, args.shingle_words
    ).write.parquet(args.output)


def cut_repeats(spark: SparkSession, args: Namespace) -> None:
    """Cut every passage that has occurred earlier in the corpus."""
    remove_repeats(
        spark.read.parquet(args.docs), min_words=args.min_words
    ).write.parquet(args.output)


def search(spark: SparkSession, args: Namespace) -> None:
    """Find the nearest vectors of each query, exactly, leaving out the one with its own id."""
    queries = spark.read.parquet(args.queries)
    candidates = spark.read.parquet(args.candidates)
    search_top_k(queries, candidates, args.top, args.metric).write.parquet(args.output)


def mix(spark: SparkSession, args: Namespace) -> None:
    """Repeat and sample the documents so that their sources reach given weights."""
    docs = spark.read.parquet(args.docs)
    weights = spark.read.parquet(args.weights)
    decided = mixing.mix_sources(
        mixing.compute_document_stats(docs), weights, args.words, args.max_epochs
    )
    mixing.apply_mix(docs, decided).write.parquet(args.output)


def pack(spark: SparkSession, args: Namespace) -> None:
    """Tokenize the documents and pack them into padded training sequences."""
    pieces = pack_documents(
        spark.read.parquet(args.docs), args.tokenizer, args.capacity
    )
    assemble_sequences(pieces, args.capacity).write.parquet(args.output)


def build_parser() -> ArgumentParser:
    """One subcommand for each command function above, named and described by it."""
    parser = ArgumentParser(prog="obsflow.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[SparkSession, Namespace], None], **inputs: str
    ) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name, meaning in (inputs | {"output": "must not exist yet"}).items():
            sub.add_argument(name, help=meaning)
        return sub

    add(
        convert_arc,
        archives="plain or gzipped ARC files: a pattern, a folder or one file",
    )

    sub = add(
        filter_urls,
        pages="table of page_id, url and html",
        rules="table of verdict, host and path",
    )
    sub.add_argument("--redirects", help="table of url and target")

    sub = add(keep_languages, docs=DOCUMENTS_HELP, examples="table of text and lang")
    sub.add_argument("--languages", nargs="+", help="by default, all of the examples")

    add(score_toxicity, docs=DOCUMENTS_HELP, labels="table of doc_id and toxic")
    add(drop_copies, docs=DOCUMENTS_HELP)

    sub = add(drop_near_copies, docs=DOCUMENTS_HELP)
    sub.add_argument(
        "--threshold",
        type=float,
        default=0.8,
        help="the Jaccard similarity that links two texts",
    )
    sub.add_argument("--shingle-words", type=int, default=5)

    sub = add(cut_repeats, docs=DOCUMENTS_HELP)
    sub.add_argument(
        "--min-words", type=int, default=20, help="the shortest passage that counts"
    )

    sub = add(search, queries=VECTORS_HELP, candidates=VECTORS_HELP)
    sub.add_argument("--top", type=int, default=5, help="results per query")
    sub.add_argument("--metric", choices=METRICS, default=METRICS[0])

    sub = add(
        mix,
        docs="table of doc_id, text and source",
        weights="table of source and weight",
    )
    sub.add_argument(
        "--words", type=float, help="the size of the mix; by default that of the corpus"
    )
    sub.add_argument(
        "--max-epochs", type=float, default=3, help="how often a source may be repeated"
    )

    sub = add(
        pack, docs=DOCUMENTS_HELP, tokenizer="JSON file of the tokenizers library"
    )
    sub.add_argument("--capacity", type=int, default=1024, help="tokens per sequence")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and give back the space of its intermediate tables."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"obsflow {args.command.__name__}")
    with workspace.disposable(spark):
        args.command(spark, args)
