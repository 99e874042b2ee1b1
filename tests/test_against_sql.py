"""Every table query agrees with the DuckDB SQL that states its result, over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from linemill.plans import contact_jobs, file_jobs, join_jobs, number_jobs, pair_jobs, record_jobs, text_jobs

CASES = [
    (text_jobs.read_text_lines, text_jobs.READ_LINES_SQL),
    (text_jobs.tokenize_lines, text_jobs.TOKENIZE_LINES_SQL),
    (text_jobs.word_count, text_jobs.WORD_COUNT_SQL),
    (text_jobs.word_count_by_file, text_jobs.WORD_COUNT_BY_FILE_SQL),
    (text_jobs.word_count_letter_shards, text_jobs.WORD_COUNT_LETTER_SHARDS_SQL),
    (text_jobs.top_words_per_file, text_jobs.TOP_WORDS_PER_FILE_SQL),
    (number_jobs.load_numbers, number_jobs.LOAD_NUMBERS_SQL),
    (number_jobs.number_line_rejects, number_jobs.NUMBER_LINE_REJECTS_SQL),
    (number_jobs.number_stats, number_jobs.NUMBER_STATS_SQL),
    (number_jobs.number_stats_by_file, number_jobs.NUMBER_STATS_BY_FILE_SQL),
    (number_jobs.stats_report, number_jobs.STATS_REPORT_SQL),
    (number_jobs.sum_and_count, number_jobs.SUM_AND_COUNT_SQL),
    (number_jobs.chained_mean, number_jobs.CHAINED_MEAN_SQL),
    (pair_jobs.parse_pairs, pair_jobs.PARSE_PAIRS_SQL),
    (pair_jobs.pair_line_rejects, pair_jobs.PAIR_LINE_REJECTS_SQL),
    (pair_jobs.sort_pairs_fixed_ranges, pair_jobs.SORT_PAIRS_FIXED_RANGES_SQL),
    (pair_jobs.sort_pairs_by_value, pair_jobs.SORT_PAIRS_BY_VALUE_SQL),
    (pair_jobs.secondary_sort_lists, pair_jobs.SECONDARY_SORT_LISTS_SQL),
    (pair_jobs.pair_key_counts, pair_jobs.PAIR_KEY_COUNTS_SQL),
    (pair_jobs.pack_pairs_sequence, pair_jobs.PACK_PAIRS_SEQUENCE_SQL),
    (record_jobs.key_length_histogram, record_jobs.KEY_LENGTH_HISTOGRAM_SQL),
    (record_jobs.key_length_top10, record_jobs.KEY_LENGTH_TOP10_SQL),
    (record_jobs.lookup_by_key, record_jobs.LOOKUP_BY_KEY_SQL),
    (record_jobs.lookup_by_source, record_jobs.LOOKUP_BY_SOURCE_SQL),
    (record_jobs.lookup_by_source_and_key, record_jobs.LOOKUP_BY_SOURCE_AND_KEY_SQL),
    (record_jobs.sort_points, record_jobs.SORT_POINTS_SQL),
    (join_jobs.extract_trailing_key, join_jobs.EXTRACT_TRAILING_KEY_SQL),
    (join_jobs.factory_line_rejects, join_jobs.FACTORY_LINE_REJECTS_SQL),
    (join_jobs.address_latest, join_jobs.ADDRESS_LATEST_SQL),
    (join_jobs.address_line_rejects, join_jobs.ADDRESS_LINE_REJECTS_SQL),
    (join_jobs.factory_address_join, join_jobs.FACTORY_ADDRESS_JOIN_SQL),
    (join_jobs.factory_address_report, join_jobs.FACTORY_ADDRESS_REPORT_SQL),
    (contact_jobs.contacts_by_city, contact_jobs.CONTACTS_BY_CITY_SQL),
    (contact_jobs.contact_line_rejects, contact_jobs.CONTACT_LINE_REJECTS_SQL),
    (file_jobs.merge_small_files, file_jobs.MERGE_SMALL_FILES_SQL),
    (file_jobs.gzip_archive, file_jobs.GZIP_ARCHIVE_SQL),
    (file_jobs.compact_small_files_unordered, file_jobs.COMPACT_SMALL_FILES_UNORDERED_SQL),
    (file_jobs.small_file_sizes, file_jobs.SMALL_FILE_SIZES_SQL),
    (contact_jobs.city_contact_counts, contact_jobs.CITY_CONTACT_COUNTS_SQL),
    (join_jobs.address_replacements, join_jobs.ADDRESS_REPLACEMENTS_SQL),
    (text_jobs.word_count_by_file_top_share, text_jobs.WORD_COUNT_BY_FILE_TOP_SHARE_SQL),
    (text_jobs.inverted_index, text_jobs.INVERTED_INDEX_SQL),
    (text_jobs.file_keywords, text_jobs.FILE_KEYWORDS_SQL),
    (number_jobs.number_percentiles_by_file, number_jobs.NUMBER_PERCENTILES_BY_FILE_SQL),
    (number_jobs.number_daily_load, number_jobs.NUMBER_DAILY_LOAD_SQL),
    (text_jobs.trending_words, text_jobs.TRENDING_WORDS_SQL),
    (text_jobs.word_collocations, text_jobs.WORD_COLLOCATIONS_SQL),
    (pair_jobs.generated_sort_check, pair_jobs.GENERATED_SORT_CHECK_SQL),
    (pair_jobs.pack_tagged_records, pair_jobs.PACK_TAGGED_RECORDS_SQL),
    (record_jobs.lookup_request_list, record_jobs.LOOKUP_REQUEST_LIST_SQL),
    (join_jobs.factory_address_coverage, join_jobs.FACTORY_ADDRESS_COVERAGE_SQL),
    (record_jobs.key_length_histogram_fixed_total, record_jobs.KEY_LENGTH_HISTOGRAM_FIXED_TOTAL_SQL),
]

TABLES = ["doc_lines", "number_lines", "pair_lines", "tagged_records", "contact_lines", "factory_lines",
          "address_lines", "small_files", "geo_points", "generated_pair_lines"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, tables):
    """The sf0.01 tables, and the small copy with NULLs and repeated rows and keys when present."""
    path = os.path.join(os.path.dirname(tables), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(row):
    return tuple(tuple(x) if isinstance(x, list) else "NaN" if isinstance(x, float) and math.isnan(x) else (round(x, 9) if isinstance(x, float) else x) for x in row)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, duck, query, sql):
    df = query(spark, folder)
    expected = duck.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns]
    got = Counter(_norm(r) for r in df.collect())
    want = Counter(_norm(r) for r in expected.fetchall())
    assert got == want
