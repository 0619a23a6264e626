"""Jobs over the ``text_lines`` table (document lines delivered to a table).

Every function takes ``(spark, folder)``, where ``folder`` holds the tables
as ``<name>.parquet``, and returns a lazy DataFrame. Unless a job says
otherwise, every delivered row counts (re-deliveries and revisions
included) and null lines add nothing.

The ``*_SQL`` constants state the same results in plain SQL over the same
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcalc.functions.text import lowercase
from textcalc.operators import counting, dedup, index, ordering, search, sketches, vocabulary
from textcalc.operators.spread import lines_in_small_tasks
from textcalc.sources.tables import read_table

TOP_WORDS = 20


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """(word, n): occurrences of each lower-cased token."""
    return counting.word_count(_lines(spark, folder))


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(line), '[^ \\t\\n\\r\\f]+')) AS word FROM text_lines)
GROUP BY word
"""


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, pos, token) for every token of every delivered row."""
    return counting.tokenize(_lines(spark, folder))


TOKENIZE_SQL = """
SELECT line_id, CAST(pos AS INTEGER) AS pos, toks[pos] AS token
FROM (SELECT line_id, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS toks FROM text_lines) t,
     range(1, len(toks) + 1) r(pos)
"""


def lowercase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, line) with the line lower-cased; null stays null."""
    return _lines(spark, folder).select("line_id", lowercase("line").alias("line"))


LOWERCASE_SQL = "SELECT line_id, lower(line) AS line FROM text_lines"


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """(term, doc_id, tf): case-kept term counts per document path."""
    return counting.term_frequencies(_lines(spark, folder))


TERM_FREQUENCIES_SQL = """
SELECT term, doc_path AS doc_id, count(*) AS tf
FROM (SELECT doc_path, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS term FROM text_lines)
GROUP BY term, doc_path
"""


def posting_lists(spark: SparkSession, folder: str) -> DataFrame:
    """(term, postings array<struct<doc_id, tf>>) ordered by document id."""
    return index.posting_lists(term_frequencies(spark, folder))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """(term, postings): ``doc_path:tf;`` for every document holding the term."""
    return index.inverted_index(_lines(spark, folder))


INVERTED_INDEX_SQL = """
WITH f AS (
  SELECT term, doc_path, count(*) AS tf
  FROM (SELECT doc_path, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS term FROM text_lines)
  GROUP BY term, doc_path)
SELECT term, string_agg(doc_path || ':' || tf || ';', '' ORDER BY doc_path) AS postings
FROM f GROUP BY term
"""


def format_postings(spark: SparkSession, folder: str) -> DataFrame:
    """(term, postings) with the document collection as the document id."""
    lines = _lines(spark, folder)
    coll = counting.collection_of("doc_path")
    tf = counting.term_frequencies(lines.withColumn("doc_path", coll))
    return index.format_postings(tf)


COLLECTION_SQL = "regexp_extract(doc_path, '/data/corpus/([^/]*)', 1)"

FORMAT_POSTINGS_SQL = f"""
WITH f AS (
  SELECT term, coll, count(*) AS tf
  FROM (SELECT {COLLECTION_SQL} AS coll,
               unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS term FROM text_lines)
  GROUP BY term, coll)
SELECT term, string_agg(coll || ':' || tf || ';', '' ORDER BY coll) AS postings
FROM f GROUP BY term
"""


def word_count_per_collection(spark: SparkSession, folder: str) -> DataFrame:
    """(collection, word, n): lower-cased token counts per document collection."""
    return counting.word_count_per_collection(_lines(spark, folder))


WORD_COUNT_PER_COLLECTION_SQL = f"""
SELECT collection, word, count(*) AS n
FROM (SELECT {COLLECTION_SQL} AS collection,
             unnest(regexp_extract_all(lower(line), '[^ \\t\\n\\r\\f]+')) AS word FROM text_lines)
GROUP BY collection, word
"""


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """(word, n): partial counts per collection merged into word totals."""
    return counting.merged_word_count(_lines(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """(term, df, n): documents holding each case-kept term, and its occurrences."""
    return counting.document_frequency(term_frequencies(spark, folder))


DOCUMENT_FREQUENCY_SQL = f"""
SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS n FROM ({TERM_FREQUENCIES_SQL}) GROUP BY term
"""


def document_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document path: rows, null lines, tokens, distinct terms, arrival range."""
    return counting.document_stats(_lines(spark, folder))


DOCUMENT_STATS_SQL = """
WITH r AS (
  SELECT doc_path, count(*) AS rows_total, count(*) FILTER (WHERE line IS NULL) AS null_lines,
         CAST(coalesce(sum(len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+'))), 0) AS BIGINT) AS tokens,
         min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
  FROM text_lines GROUP BY doc_path),
t AS (
  SELECT doc_path, count(DISTINCT term) AS terms
  FROM (SELECT doc_path, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS term FROM text_lines)
  GROUP BY doc_path)
SELECT r.doc_path, rows_total, null_lines, tokens, coalesce(terms, 0) AS terms, first_ingested, last_ingested
FROM r LEFT JOIN t USING (doc_path)
"""


def order_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """(pos, word, n): word counts in ascending word (UTF-8 byte) order."""
    return ordering.order_by_key(word_count(spark, folder))


ORDER_BY_KEY_SQL = f"""
SELECT row_number() OVER (ORDER BY word) AS pos, word, n FROM ({WORD_COUNT_SQL})
"""


def order_by_count_desc(spark: SparkSession, folder: str) -> DataFrame:
    """(pos, word, n): most frequent words first, ties by word ascending."""
    return ordering.order_by_count_desc(word_count(spark, folder))


ORDER_BY_COUNT_DESC_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word) AS pos, word, n FROM ({WORD_COUNT_SQL})
"""


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """(pos, word, n): the twenty most frequent lower-cased words."""
    top = ordering.top_by_count(word_count(spark, folder), TOP_WORDS)
    return top.select(F.col("pos").cast("int").alias("pos"), "word", "n")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS pos, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT {TOP_WORDS}
"""


TOP_WORDS_PER_COLLECTION = 10


def top_words_per_collection(spark: SparkSession, folder: str) -> DataFrame:
    """(collection, pos, word, n): the ten most frequent words of each collection."""
    counts = counting.word_count_per_collection(_lines(spark, folder))
    return ordering.top_by_count_per_group(counts, "collection", TOP_WORDS_PER_COLLECTION)


def rank_words_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """(word, n, rank): dense rank of the count, largest first."""
    return ordering.rank_by_count(word_count(spark, folder))


RANK_WORDS_BY_COUNT_SQL = f"""
SELECT word, n, dense_rank() OVER (ORDER BY n DESC) AS rank FROM ({WORD_COUNT_SQL})
"""


def distinct_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """text_lines without exact re-deliveries: one row per line_id."""
    return dedup.distinct_deliveries(_lines(spark, folder))


DISTINCT_DELIVERIES_SQL = """
SELECT DISTINCT line_id, doc_path, line_no, line, written_at, ingested_at FROM text_lines
"""

LATEST_LINES_SQL = """
SELECT doc_path, line_no, line_id, line, written_at, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY doc_path, line_no
                                   ORDER BY ingested_at DESC, line_id DESC) AS rn
      FROM text_lines)
WHERE rn = 1
"""


def word_count_latest(spark: SparkSession, folder: str) -> DataFrame:
    """(word, n) over the current version of every document line."""
    return counting.word_count(dedup.latest_lines(_lines(spark, folder)))


WORD_COUNT_LATEST_SQL = WORD_COUNT_SQL.replace("FROM text_lines", f"FROM ({LATEST_LINES_SQL})")


def inverted_index_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Case-kept inverted index over the current version of every document line."""
    return index.inverted_index(dedup.latest_lines(_lines(spark, folder)))


INVERTED_INDEX_LATEST_SQL = INVERTED_INDEX_SQL.replace("FROM text_lines", f"FROM ({LATEST_LINES_SQL})")

SUM_BY_KEY_SQL = f"""
SELECT word, CAST(sum(n) AS BIGINT) AS n FROM ({WORD_COUNT_PER_COLLECTION_SQL}) GROUP BY word
"""

WORD_COUNT_LINES_SQL = f"SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM ({WORD_COUNT_SQL})"

SORTED_WORD_COUNT_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY word) AS pos, word || chr(9) || CAST(n AS VARCHAR) AS line
FROM ({WORD_COUNT_SQL})
"""

HOURLY_WORD_COUNT_SQL = """
SELECT date_trunc('hour', written_at) AS window_start, word, count(*) AS n
FROM (SELECT written_at, unnest(regexp_extract_all(lower(line), '[^ \\t\\n\\r\\f]+')) AS word
      FROM text_lines WHERE written_at IS NOT NULL AND line IS NOT NULL)
GROUP BY window_start, word
"""


# --- estimates --------------------------------------------------------------------


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row: estimated number of distinct lower-cased words (HyperLogLog)."""
    words = counting.explode_tokens(_lines(spark, folder), out="word", lower=True)
    return sketches.approx_distinct(words, "word", "distinct_words")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """(word, n_est): the twenty most frequent words from one bounded-memory pass."""
    words = counting.explode_tokens(_lines(spark, folder), out="word", lower=True)
    return sketches.heavy_hitters(words, "word", TOP_WORDS)


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """(term, df_est): estimated number of documents holding each case-kept term."""
    terms = counting.explode_tokens(_lines(spark, folder), out="term", keep=["doc_path"])
    return sketches.approx_distinct_by(terms, "term", "doc_path", "df_est")


# --- search -------------------------------------------------------------------------


def search_all_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best documents per query holding all of its terms, by summed term counts."""
    return search.search_all_terms(read_table(spark, folder, "term_queries"), _lines(spark, folder))


def search_any_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best documents per query holding any of its terms, more matches first."""
    return search.search_any_terms(read_table(spark, folder, "term_queries"), _lines(spark, folder))


_QUERY_MATCHES_SQL = f"""
WITH qt AS (
  SELECT query_id, term, len(terms) AS n_terms
  FROM (SELECT query_id, list_distinct(regexp_extract_all(query_text, '[^ \\t\\n\\r\\f]+')) AS terms
        FROM term_queries WHERE query_text IS NOT NULL),
       unnest(terms) AS u(term)
  WHERE len(terms) > 0),
tf AS ({TERM_FREQUENCIES_SQL})
SELECT query_id, doc_id AS doc_path, count(*) AS matched, CAST(sum(tf) AS BIGINT) AS score, any_value(n_terms) AS n_terms
FROM qt JOIN tf USING (term)
GROUP BY query_id, doc_id
"""

SEARCH_ALL_TERMS_SQL = f"""
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_path, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_path) AS rank
  FROM ({_QUERY_MATCHES_SQL}) WHERE matched = n_terms)
WHERE rank <= 10
"""

SEARCH_ANY_TERMS_SQL = f"""
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_path, CAST(matched AS INTEGER) AS matched, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY matched DESC, score DESC, doc_path) AS rank
  FROM ({_QUERY_MATCHES_SQL}))
WHERE rank <= 10
"""

POSTING_LISTS_SQL = f"""
SELECT term, list(struct_pack(doc_id := doc_id, tf := tf) ORDER BY doc_id) AS postings
FROM ({TERM_FREQUENCIES_SQL}) GROUP BY term
"""

TOP_WORDS_PER_COLLECTION_SQL = f"""
SELECT collection, CAST(pos AS INTEGER) AS pos, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY collection ORDER BY n DESC, word) AS pos
  FROM ({WORD_COUNT_PER_COLLECTION_SQL}))
WHERE pos <= {TOP_WORDS_PER_COLLECTION}
"""


def search_phrase(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best documents per query by how often they hold its tokens as an exact phrase."""
    return search.search_phrase(read_table(spark, folder, "term_queries"), _lines(spark, folder))


SEARCH_PHRASE_SQL = """
WITH asked AS (
  SELECT query_id, regexp_extract_all(query_text, '[^ \\t\\n\\r\\f]+') AS terms FROM term_queries WHERE query_text IS NOT NULL),
phrases AS (SELECT DISTINCT terms FROM asked WHERE len(terms) > 0),
lines AS (SELECT doc_path, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS toks FROM text_lines WHERE line IS NOT NULL),
starts AS (
  SELECT terms, doc_path, toks, i FROM lines, range(1, len(toks) + 1) r(i), phrases WHERE toks[i] = terms[1]),
hits AS (
  SELECT terms, doc_path, count(*) AS hits FROM starts WHERE toks[i:i + len(terms) - 1] = terms GROUP BY ALL)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_path, hits FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY hits DESC, doc_path) AS rank
  FROM asked JOIN hits USING (terms))
WHERE rank <= 10
"""


# --- vocabulary ---------------------------------------------------------------------


def suggest_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The closest indexed term for every searched term that the index lacks."""
    return vocabulary.suggest_terms(read_table(spark, folder, "term_queries"), _lines(spark, folder))


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten terms of each document that are frequent there and rare elsewhere."""
    return vocabulary.document_keywords(lines_in_small_tasks(_lines(spark, folder)))


DOCUMENT_KEYWORDS_SQL = f"""
WITH tf AS ({TERM_FREQUENCIES_SQL}),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
scored AS (
  SELECT doc_id AS doc_path, term, tf, df,
         round(tf * ln((SELECT count(DISTINCT doc_id) FROM tf) / df), 6) AS score
  FROM tf JOIN df USING (term))
SELECT doc_path, CAST(rank AS INTEGER) AS rank, term, tf, df, score FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY score DESC, term) AS rank FROM scored)
WHERE rank <= 10
"""


def next_words(spark: SparkSession, folder: str) -> DataFrame:
    """How often, and how likely, each word follows another."""
    return vocabulary.next_words(_lines(spark, folder))


NEXT_WORDS_SQL = """
SELECT word, next_word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
FROM (SELECT toks[i] AS word, toks[i + 1] AS next_word
      FROM (SELECT regexp_extract_all(lower(line), '[^ \\t\\n\\r\\f]+') AS toks FROM text_lines WHERE line IS NOT NULL) t,
           range(1, len(toks)) r(i))
GROUP BY word, next_word
"""


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most relevant documents per query by BM25."""
    return search.ranked_search(read_table(spark, folder, "term_queries"), _lines(spark, folder))


RANKED_SEARCH_SQL = f"""
WITH tf AS ({TERM_FREQUENCIES_SQL}),
lengths AS (SELECT doc_id, sum(tf) AS len FROM tf GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, avg(len) AS mean FROM lengths),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
asked AS (
  SELECT query_id, unnest(list_distinct(regexp_extract_all(query_text, '[^ \\t\\n\\r\\f]+'))) AS term
  FROM term_queries WHERE query_text IS NOT NULL),
scored AS (
  SELECT query_id, doc_id AS doc_path,
         round(sum(ln(1 + (docs - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / mean)), 9) AS score
  FROM asked JOIN tf USING (term) JOIN df USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY query_id, doc_id)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_path, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_path) AS rank FROM scored)
WHERE rank <= 10
"""
