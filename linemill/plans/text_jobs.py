"""Word jobs over a folder of line tables (``doc_lines``) or over text files.

Functions taking ``(spark, folder)`` read the ``doc_lines`` table in that
folder and return the job's result as a DataFrame. ``*_job`` functions read
text files or folders and write the job's output files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import word_index, word_statistics, words
from linemill.session import stage_table
from linemill.sources.lines import read_lines, read_table, tag_source_file
from linemill.sources.sinks import write_kv_text

TEXT_TABLE = "doc_lines"


def _lines(spark: SparkSession, folder: str, columns=("line",)) -> DataFrame:
    return read_table(spark, folder, TEXT_TABLE, list(columns))


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, line)`` for every stored line, NULL lines included."""
    return tag_source_file(_lines(spark, folder, ("file_path", "line")))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_path, line_no, pos, word)``: one row per token occurrence."""
    lines = _lines(spark, folder, ("file_path", "line_no", "line"))
    return words.tokenize(lines, keep=["file_path", "line_no"], with_pos=True)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n)`` over all lines."""
    return words.word_count(_lines(spark, folder))


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """``(source_file, word, n)`` grouped by file base name."""
    lines = words.with_source_file(_lines(spark, folder, ("file_path", "line")))
    return words.word_count_by_source(lines)


def word_count_letter_shards(spark: SparkSession, folder: str, buckets: int = 2) -> DataFrame:
    """``(bucket, word, n)`` with alphabet-range buckets."""
    return words.word_count_letter_shards(_lines(spark, folder), buckets=buckets)


def top_words_per_file(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """``(source_file, rank, word, n)``: the ``n`` most frequent tokens per file base name."""
    lines = words.with_source_file(_lines(spark, folder, ("file_path", "line")))
    return words.top_words_per_source(lines, n)


def word_count_by_file_top_share(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """``(source_file, tokens, top_tokens, share)``: how much of each file its ``n`` most frequent words make up."""
    counts = stage_table(word_count_by_file(spark, folder), "file-word-counts")
    top = words.top_n_per_group(counts, ["source_file"], [F.col("n").desc(), F.col("word")], n).groupBy("source_file").agg(F.sum("n").alias("top_tokens"))
    joined = counts.groupBy("source_file").agg(F.sum("n").alias("tokens")).join(top, "source_file")
    return joined.select("source_file", "tokens", "top_tokens", (F.col("top_tokens") / F.col("tokens")).alias("share"))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, n_files, files, counts)``: the files that contain each word, most occurrences first."""
    return word_index.posting_lists(word_index.postings(_lines(spark, folder, ("file_path", "line"))))


def file_keywords(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """``(file_path, rank, word, n, score)``: the ``n`` words that set each file apart from the others."""
    return word_index.file_keywords(_lines(spark, folder, ("file_path", "line")), n)


def trending_words(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """``(day, rank, word, n, prev_n, rise)``: per day the ``n`` words whose share rose most since the day before."""
    return word_statistics.trending_words(_lines(spark, folder, ("ingested_at", "line")), n)


def word_collocations(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """``(rank, first, second, n, score)``: the pairs of neighbouring words that are least likely by chance."""
    return word_statistics.collocations(_lines(spark, folder), limit)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """``(tokens, distinct_words)``: exact token total, estimated vocabulary size."""
    return words.token_summary(_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str, support: float = 0.005) -> DataFrame:
    """``(word, n_est)`` for tokens making up at least ``support`` of all tokens."""
    return words.frequent_words(_lines(spark, folder), support=support)


# ------------------------------------------------------------- file jobs


def word_count_job(spark: SparkSession, inputs: str | Sequence[str], out: str, mode: str = "error") -> DataFrame:
    """Count tokens of text files or folders; write 'word<TAB>n' lines sorted by word."""
    counts = words.word_count(read_lines(spark, inputs))
    ordered = counts.repartitionByRange("word").sortWithinPartitions("word")
    write_kv_text(ordered, out, ["word", "n"], mode)
    return counts


def word_count_by_file_job(spark: SparkSession, inputs: str | Sequence[str], out: str, mode: str = "error") -> DataFrame:
    """Per-file-name counts written as 'source_file<TAB>word<TAB>n' lines."""
    counts = words.word_count_by_source(read_lines(spark, inputs))
    write_kv_text(counts, out, ["source_file", "word", "n"], mode)
    return counts


def word_count_letter_shards_job(spark: SparkSession, inputs: str | Sequence[str], out: str, buckets: int = 2,
                                 mode: str = "error") -> DataFrame:
    """One output folder per bucket ('bucket=<b>'), each with 'word<TAB>n' lines sorted by word."""
    counts = words.word_count_letter_shards(read_lines(spark, inputs), buckets=buckets)
    ordered = counts.repartitionByRange("bucket", "word").sortWithinPartitions("bucket", "word")
    write_kv_text(ordered, out, ["word", "n"], mode, partition_by=["bucket"])
    return counts


def top_words_job(spark: SparkSession, inputs: str | Sequence[str], out: str, n: int = 10, mode: str = "error") -> DataFrame:
    top = words.top_words_per_source(read_lines(spark, inputs), n)
    write_kv_text(top.orderBy("source_file", "rank"), out, ["source_file", "rank", "word", F.col("n")], mode)
    return top


def inverted_index_job(spark: SparkSession, inputs: str | Sequence[str], out: str, shards: int = word_index.SHARDS, mode: str = "error") -> None:
    """Index text files or folders for ``word_index.look_up``."""
    word_index.write_index(word_index.postings(read_lines(spark, inputs, with_path=True)), out, shards, mode)


# ------------------------------------- expected results as DuckDB SQL

# Token occurrences of every stored line; separators are space, tab, LF, CR, FF.
TOKENS_SQL = r"""
SELECT file_path, line_no, generate_subscripts(toks, 1) AS pos, unnest(toks) AS word
FROM (SELECT file_path, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM doc_lines)
"""

READ_LINES_SQL = r"""
SELECT regexp_extract(file_path, '[^/]*$') AS source_file, line FROM doc_lines
"""

TOKENIZE_LINES_SQL = r"SELECT file_path, line_no, CAST(pos AS INTEGER) AS pos, word FROM (" + TOKENS_SQL + ")"

WORD_COUNT_SQL = r"SELECT word, count(*) AS n FROM (" + TOKENS_SQL + ") GROUP BY word"

WORD_COUNT_BY_FILE_SQL = (
    r"SELECT regexp_extract(file_path, '[^/]*$') AS source_file, word, count(*) AS n FROM ("
    + TOKENS_SQL
    + ") GROUP BY 1, 2"
)

# Two buckets: A-M is 0, N-Z is 1; 'ß' upper-cases to 'SS' as in full Unicode mapping.
WORD_COUNT_LETTER_SHARDS_SQL = (
    r"""SELECT CASE WHEN ascii(left(upper(CASE WHEN left(word, 1) = 'ß' THEN 'SS' ELSE left(word, 1) END), 1))
                     BETWEEN 78 AND 90 THEN 1 ELSE 0 END AS bucket, word, n
FROM ("""
    + WORD_COUNT_SQL
    + ")"
)

TOP_WORDS_PER_FILE_SQL = (
    r"""SELECT source_file, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT source_file, word, n, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, word) AS rank
  FROM ("""
    + WORD_COUNT_BY_FILE_SQL
    + ")) WHERE rank <= 10"
)

WORD_COUNT_BY_FILE_TOP_SHARE_SQL = (
    r"""SELECT source_file, CAST(sum(n) AS BIGINT) AS tokens, CAST(sum(n) FILTER (WHERE place <= 10) AS BIGINT) AS top_tokens,
       sum(n) FILTER (WHERE place <= 10) / sum(n) AS share
FROM (SELECT source_file, n, row_number() OVER (PARTITION BY source_file ORDER BY n DESC) AS place FROM ("""
    + WORD_COUNT_BY_FILE_SQL
    + ")) GROUP BY source_file"
)

POSTINGS_SQL = r"SELECT word, file_path, count(*) AS n FROM (" + TOKENS_SQL + ") GROUP BY word, file_path"

INVERTED_INDEX_SQL = (
    r"""SELECT word, count(*) AS n_files, list(file_path ORDER BY n DESC, file_path) AS files,
       list(n ORDER BY n DESC, file_path) AS counts FROM ("""
    + POSTINGS_SQL
    + ") GROUP BY word"
)

FILE_KEYWORDS_SQL = (
    r"WITH p AS (" + POSTINGS_SQL + r"""), s AS (
  SELECT file_path, word, n, round(n * ln((SELECT count(DISTINCT file_path) FROM p)::DOUBLE / count(*) OVER (PARTITION BY word)), 6) AS score FROM p)
SELECT file_path, CAST(place AS INTEGER) AS rank, word, n, score
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS place FROM s) WHERE place <= 10
"""
)

TRENDING_WORDS_SQL = r"""
WITH c AS (SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*) AS n
           FROM (SELECT ingested_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM doc_lines) GROUP BY 1, 2),
     d AS (SELECT day, CAST(sum(n) AS BIGINT) AS total, lag(CAST(sum(n) AS BIGINT)) OVER (ORDER BY day) AS prev_total, lag(day) OVER (ORDER BY day) AS prev_day FROM c GROUP BY day),
     r AS (SELECT c.day, c.word, c.n, coalesce(p.n, 0) AS prev_n, total, prev_total FROM c JOIN d ON c.day = d.day AND prev_day IS NOT NULL
           LEFT JOIN c p ON p.day = d.prev_day AND p.word = c.word)
SELECT day, CAST(place AS INTEGER) AS rank, word, n, prev_n, n / total - prev_n / prev_total AS rise
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n * prev_total - prev_n * total DESC, word) AS place
      FROM r WHERE n * prev_total > prev_n * total) WHERE place <= 10
"""

WORD_COLLOCATIONS_SQL = r"""
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM doc_lines),
     p AS (SELECT a AS first, b AS second, count(*) AS n
           FROM (SELECT unnest(w[1:len(w) - 1]) AS a, unnest(w[2:len(w)]) AS b FROM t WHERE len(w) > 1) GROUP BY 1, 2),
     s AS (SELECT first, second, n, CAST(sum(n) OVER (PARTITION BY first) AS DOUBLE) AS r, CAST(sum(n) OVER (PARTITION BY second) AS DOUBLE) AS c,
                  CAST(sum(n) OVER () AS DOUBLE) AS t FROM p),
     g AS (SELECT first, second, n, round(2 * (n * ln(n / (r * c / t)) + CASE WHEN r > n THEN (r - n) * ln((r - n) / (r * (t - c) / t)) ELSE 0 END
                  + CASE WHEN c > n THEN (c - n) * ln((c - n) / ((t - r) * c / t)) ELSE 0 END
                  + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * ln((t - r - c + n) / ((t - r) * (t - c) / t)) ELSE 0 END), 3) AS score
           FROM s WHERE n * t > r * c)
SELECT CAST(row_number() OVER (ORDER BY score DESC, first, second) AS INTEGER) AS rank, first, second, n, score
FROM g ORDER BY score DESC, first, second LIMIT 1000
"""

STREAMING_WORD_COUNT_SQL = WORD_COUNT_SQL
