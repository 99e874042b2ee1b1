"""Command line: ``python -m linemill <job> [options]`` runs one batch job on files.

Examples::

    python -m linemill word-count /data/text /out/wc
    python -m linemill sort-fixed /data/pairs /out/sorted --on-error drop
    python -m linemill join-report /data/factories /data/addresses /out/report
    python -m linemill compact /data/spool /out/compacted --num-files 4 --gzip

Every job fails if its output exists unless ``--overwrite`` is given (SequenceFile
outputs never overwrite). A failing job exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import sys

from linemill.operators import records
from linemill.plans import contact_jobs, file_jobs, join_jobs, number_jobs, pair_jobs, record_jobs, text_jobs
from linemill.session import build_session
from linemill.sources import generate_pairs, pair_text_lines, read_lines, read_sequence_file, write_kv_text


def run(args: argparse.Namespace) -> None:
    from pyspark.sql import SparkSession

    existing = SparkSession.getActiveSession()
    spark = build_session(f"linemill-{args.job}", master=args.master)
    mode = "overwrite" if args.overwrite else "error"
    job = args.job
    if job == "word-count":
        text_jobs.word_count_job(spark, args.inputs, args.out, mode)
    elif job == "word-count-by-file":
        text_jobs.word_count_by_file_job(spark, args.inputs, args.out, mode)
    elif job == "letter-shards":
        text_jobs.word_count_letter_shards_job(spark, args.inputs, args.out, args.buckets, mode)
    elif job == "top-words":
        text_jobs.top_words_job(spark, args.inputs, args.out, args.n, mode)
    elif job == "number-stats":
        number_jobs.number_stats_job(spark, args.inputs, args.out, args.on_error, mode)
    elif job == "number-stats-by-file":
        number_jobs.number_stats_by_file_job(spark, args.inputs, args.out, args.on_error, mode)
    elif job == "sum-count":
        number_jobs.sum_and_count_job(spark, args.inputs, args.out, args.on_error, mode)
    elif job == "chained-mean":
        number_jobs.chained_mean_job(spark, read_lines(spark, args.inputs), args.out, on_error=args.on_error, mode=mode)
    elif job in ("sort-fixed", "sort-sampled", "secondary-sort"):
        pairs = records.load_pairs(read_lines(spark, args.inputs), on_error=args.on_error, keep=())
        if job == "sort-fixed":
            pair_jobs.sort_fixed_ranges_job(pairs, args.out, mode=mode)
        elif job == "sort-sampled":
            pair_jobs.sort_sampled_ranges_job(pairs, args.out, args.shards, mode)
        elif args.rows:
            pair_jobs.secondary_sort_rows_job(pairs, args.out, mode)
        else:
            pair_jobs.secondary_sort_job(pairs, args.out, mode)
    elif job == "pack-pairs":
        pair_jobs.pack_pairs_job(read_lines(spark, args.inputs), args.out, on_error=args.on_error, num_files=args.num_files)
    elif job == "sort-packed":
        pair_jobs.sort_packed_pairs(spark, args.inputs[0], args.out, mode=mode)
    elif job == "lookup":
        record_jobs.lookup_job(spark, args.inputs[0], args.out, args.key, args.source, mode)
    elif job == "key-length-histogram":
        record_jobs.key_length_histogram_job(read_sequence_file(spark, args.inputs[0]), args.out, args.total, mode)
    elif job == "key-length-top":
        record_jobs.key_length_top_job(read_sequence_file(spark, args.inputs[0]), args.out, args.n, mode)
    elif job == "join-report":
        facts = read_lines(spark, [args.inputs[0]])
        dim = read_lines(spark, [args.inputs[1]], with_order=True).withColumnRenamed("line_order", "line_no")
        join_jobs.factory_address_report_job(facts, dim, args.out, args.on_error, mode)
    elif job == "contacts":
        contact_jobs.contacts_by_city_job(read_lines(spark, args.inputs), args.out, args.on_error, mode)
    elif job == "compact":
        compression = "gzip" if args.gzip else None
        file_jobs.compact_files(spark, args.inputs, args.out, args.num_files or 4, not args.unordered, compression, mode)
    elif job == "generate-pairs":
        pairs = generate_pairs(spark, args.files, args.rows_per_file, seed=args.seed)
        write_kv_text(pair_text_lines(pairs), args.out, ["line"], mode, partition_by=["file_no"])
    else:
        raise SystemExit(f"unknown job {job}")
    if existing is None:
        spark.stop()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m linemill", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=[
        "word-count", "word-count-by-file", "letter-shards", "top-words", "number-stats", "number-stats-by-file",
        "sum-count", "chained-mean", "sort-fixed", "sort-sampled", "secondary-sort", "pack-pairs", "sort-packed",
        "lookup", "key-length-histogram", "key-length-top", "join-report", "contacts", "compact", "generate-pairs",
    ])
    p.add_argument("inputs", nargs="*", help="input files or folders (join-report: facts then dimension)")
    p.add_argument("out", help="output folder")
    p.add_argument("--master", default=None)
    p.add_argument("--overwrite", action="store_true")
    p.add_argument("--on-error", dest="on_error", choices=["fail", "drop"], default="fail")
    p.add_argument("--buckets", type=int, default=2)
    p.add_argument("--n", type=int, default=10)
    p.add_argument("--shards", type=int, default=5)
    p.add_argument("--num-files", dest="num_files", type=int, default=None)
    p.add_argument("--key", default=None, help="key text for lookup")
    p.add_argument("--source", default=None, help="source file name for lookup")
    p.add_argument("--total", type=int, default=None, help="fixed total for key-length shares")
    p.add_argument("--gzip", action="store_true")
    p.add_argument("--unordered", action="store_true")
    p.add_argument("--rows", action="store_true", help="secondary-sort: one 'v<TAB>k' line per pair")
    p.add_argument("--files", type=int, default=100)
    p.add_argument("--rows-per-file", dest="rows_per_file", type=int, default=100000)
    p.add_argument("--seed", type=int, default=42)
    return p


def main(argv: list[str] | None = None) -> int:
    run(parser().parse_args(argv))
    return 0


if __name__ == "__main__":
    sys.exit(main())
