"""DuckDB statements of what the named queries return.

Each constant is an independent statement of one query over the same tables,
registered as views under their names.  Tests run them with DuckDB and compare
the rows with the Spark results.  The neighbour rule is written as a
self-join on positions below the next occurrence of the same term, which is
independent of the array slicing the Spark plan uses.
"""

from __future__ import annotations

from linestats.functions.numbers import _nd_digit_table

# --------------------------------------------------------------- fragments

_TOKEN = r"[^ \t\n\r\f]+"
_TERM = r"[^ \t\n\x0B\f\r]+"
_PIECE_BREAK = r"\r\n|\r|\n"
_LOG = r"\A([^ \t\n\x0B\f\r]+) ([^\n\r\x{85}\x{2028}\x{2029}]*) ([^ \t\n\x0B\f\r]+)\r?\z"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_TIME = r"\[([0-9]{2}/(?:" + _MONTHS + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"


def _freq(n: str, total: str) -> str:
    # printf rounds half-even on the exact binary value; the JVM formatter
    # additionally gives 0 for an exact 1/2000 ratio.
    return f"CASE WHEN {n} * 2000 = {total} THEN 0.0 ELSE printf('%.3f', {n}::DOUBLE / {total})::DOUBLE END"


def _utf16_key(expr: str) -> str:
    # Code-point order except that U+E000..U+FFFF sort after all supplementary
    # characters, which is UTF-16 code-unit order (no plane-16 text assumed).
    return (
        f"array_to_string(list_transform(string_split({expr}, ''), lambda c: "
        f"CASE WHEN unicode(c) BETWEEN 57344 AND 65535 THEN chr(unicode(c) + 991232) ELSE c END), '')"
    )


def _bucket(term: str) -> str:
    return f"CASE WHEN substring(upper({term}), 1, 1) < 'C' THEN 0 ELSE 1 END"


def _java_double(x: str) -> str:
    # The JVM prints integral magnitudes of 10^7 and more as d.dddE<exp>.
    digits = f"CAST(abs(CAST({x} AS HUGEINT)) AS VARCHAR)"
    mant = f"rtrim(substring({digits}, 2), '0')"
    sci = (
        f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END) || substring({digits}, 1, 1) || '.' || "
        f"(CASE WHEN {mant} = '' THEN '0' ELSE {mant} END) || 'E' || CAST(length({digits}) - 1 AS VARCHAR)"
    )
    return f"CASE WHEN abs({x}) >= 10000000 THEN {sci} ELSE CAST({x} AS VARCHAR) END"


def _pieces(table: str, key: str, col: str) -> str:
    return f"""
    _p AS (
      SELECT {key}, unnest(parts) AS txt, unnest(range(1, len(parts) + 1)) AS piece
      FROM (SELECT {key}, regexp_split_to_array({col}, '{_PIECE_BREAK}') AS parts
            FROM {table} WHERE {col} IS NOT NULL)
    ),
    _t AS (
      SELECT {key}, CAST(piece AS INTEGER) AS piece, regexp_extract_all(txt, '{_TERM}') AS terms
      FROM _p
    ),
    _e AS (
      SELECT {key}, piece, unnest(terms) AS term, unnest(range(0, len(terms))) AS pos
      FROM _t WHERE len(terms) > 0
    ),
    _s AS (
      SELECT *, coalesce(lead(pos) OVER (PARTITION BY {key}, piece, term ORDER BY pos), 2147483647) AS stop
      FROM _e
    ),
    _pairs AS (
      SELECT a.{key}, a.piece, CAST(a.pos AS INTEGER) AS pos, CAST(b.pos AS INTEGER) AS npos,
             a.term, b.term AS neighbor
      FROM _s a JOIN _e b
        ON a.{key} = b.{key} AND a.piece = b.piece AND b.pos > a.pos AND b.pos < a.stop
    )"""


def _rel_freq_from(pairs_cte: str) -> str:
    return f"""
    _c AS (SELECT term, neighbor, count(*) AS n FROM {pairs_cte} GROUP BY term, neighbor),
    _tot AS (SELECT term, sum(n) AS total FROM _c GROUP BY term),
    _rf AS (
      SELECT _c.term, _c.neighbor, _c.n, CAST(_tot.total AS BIGINT) AS total,
             {_freq('_c.n', '_tot.total')} AS freq
      FROM _c JOIN _tot USING (term)
    )"""


_TEXT_PAIRS = _pieces("text_lines", "line_id", "value")

# --------------------------------------------------------------- text lines

WHITESPACE_TOKENS = f"""
SELECT line_id, unnest(regexp_extract_all(value, '{_TOKEN}')) AS word
FROM text_lines WHERE value IS NOT NULL
"""

WHITESPACE_WORD_COUNTS = f"""
SELECT word, count(*) AS n FROM ({WHITESPACE_TOKENS}) GROUP BY word
"""

_CLEAN = r"""
SELECT line_id, file, lower(regexp_replace(p, '[^a-zA-Z]', '', 'g')) AS word
FROM (SELECT line_id, file, unnest(string_split_regex(value, '[ \t\n\x0B\f\r-]')) AS p
      FROM text_lines WHERE value IS NOT NULL)
WHERE p <> '' AND regexp_full_match(p, '[^0-9_.]*\.?')
"""

CLEAN_WORDS = f"SELECT line_id, word FROM ({_CLEAN})"

CLEAN_WORD_COUNTS = f"SELECT word, count(*) AS n FROM ({_CLEAN}) GROUP BY word"

CLEAN_WORD_COUNTS_BY_FILE = f"SELECT file, word, count(*) AS n FROM ({_CLEAN}) GROUP BY file, word"

WORD_TOTALS_FROM_TALLIES = """
SELECT word, CAST(sum(n) AS BIGINT) AS n FROM word_tallies GROUP BY word
"""

SORTED_WORD_COUNTS = f"""
SELECT word, n, row_number() OVER (ORDER BY {_utf16_key('word')}) AS pos
FROM ({WHITESPACE_WORD_COUNTS}) ORDER BY pos
"""

NEIGHBOR_PAIR_OCCURRENCES = f"""
WITH {_TEXT_PAIRS}
SELECT line_id, piece, pos, npos, term, neighbor FROM _pairs
"""

PAIR_COUNTS = f"""
WITH {_TEXT_PAIRS}
SELECT term, neighbor, count(*) AS n FROM _pairs GROUP BY term, neighbor
"""

TERM_TOTALS = f"""
WITH {_TEXT_PAIRS}
SELECT term, count(*) AS total FROM _pairs GROUP BY term
"""

PAIR_RELATIVE_FREQUENCY = f"""
WITH {_TEXT_PAIRS}, {_rel_freq_from('_pairs')}
SELECT term, neighbor, n, total, freq, {_bucket('term')} AS bucket FROM _rf
"""

PAIR_RELATIVE_FREQUENCY_ROWS = f"""
WITH {_TEXT_PAIRS}, {_rel_freq_from('_pairs')}
SELECT term, neighbor, n, total, freq FROM _rf
"""

PAIRS_OUTPUT_LINES = f"""
WITH {_TEXT_PAIRS}, {_rel_freq_from('_pairs')}
SELECT bucket,
       row_number() OVER (PARTITION BY bucket ORDER BY {_utf16_key('term')}, {_utf16_key('neighbor')}) AS pos,
       '(' || term || ', ' || neighbor || ')' || chr(9) || CAST(freq AS VARCHAR) AS line
FROM (SELECT *, {_bucket('term')} AS bucket FROM _rf)
"""

STRIPES_OUTPUT_LINES = f"""
WITH {_TEXT_PAIRS}, {_rel_freq_from('_pairs')},
_st AS (
  SELECT term, {_bucket('term')} AS bucket,
         term || chr(9) || '{{' || string_agg(neighbor || '=' || CAST(freq AS VARCHAR), ', '
                                 ORDER BY {_utf16_key('neighbor')}) || '}}' AS line
  FROM _rf GROUP BY term
)
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY {_utf16_key('term')}) AS pos, line FROM _st
"""

FREQUENT_PAIRS = f"""
WITH {_TEXT_PAIRS},
_c AS (SELECT term, neighbor, count(*) AS n FROM _pairs GROUP BY term, neighbor)
SELECT term, neighbor, n AS est_n FROM _c
WHERE n * 10000 >= (SELECT sum(n) FROM _c)
"""

# --------------------------------------------------------------- access logs


def _log_rows(select_cols: str = "line_id, file, line_no, value") -> str:
    src, dst = _nd_digit_table()
    last = "regexp_extract(value, '" + _LOG + "', 3)"
    digits = f"translate({last}, '{src}', '{dst}')"
    return f"""
    _d AS (SELECT {select_cols} FROM log_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
    _m AS (
      SELECT *, regexp_matches(value, '{_LOG}') AS shaped,
             regexp_extract(value, '{_LOG}', 1) AS h,
             regexp_extract(value, '{_LOG}', 2) AS middle,
             CASE WHEN {last} = '-' THEN 0
                  WHEN regexp_full_match({digits}, '[+-]?[0-9]+') THEN try_cast({digits} AS BIGINT)
             END AS b
      FROM _d
    ),
    _l AS (
      SELECT *, CASE WHEN NOT shaped THEN 'no_match' WHEN b IS NULL THEN 'bad_bytes' ELSE 'ok' END AS status,
             CASE WHEN shaped THEN h END AS host,
             CASE WHEN shaped THEN b END AS bytes
      FROM _m
    ),
    _good AS (SELECT * FROM _l WHERE status = 'ok')"""


PARSED_LOG_LINES = f"""
WITH {_log_rows()}
SELECT line_id, host, bytes FROM _good
"""

INGESTED_LOG_LINES = f"""
WITH {_log_rows()}
SELECT line_id, file, line_no, host, bytes, status FROM _l
"""

REJECTED_LOG_LINES = f"""
WITH {_log_rows()}
SELECT line_id, file, line_no, value, status AS reason FROM _l WHERE status <> 'ok'
"""

HOST_SUM_COUNT = f"""
WITH {_log_rows()}
SELECT host, CAST(sum(bytes) AS BIGINT) AS sum_bytes, count(*) AS n FROM _good GROUP BY host
"""

HOST_TRUNCATED_MEANS = f"""
WITH {_log_rows()}
SELECT host, CAST(CAST(sum(bytes) AS BIGINT) // count(*) AS DOUBLE) AS avg_bytes FROM _good GROUP BY host
"""

HOST_TRUE_MEANS = f"""
WITH {_log_rows()}
SELECT host, CAST(sum(bytes) AS DOUBLE) / count(*) AS mean_bytes FROM _good GROUP BY host
"""

HOST_MEAN_OUTPUT_LINES = f"""
WITH {_log_rows()},
_mean AS (SELECT host, CAST(CAST(sum(bytes) AS BIGINT) // count(*) AS DOUBLE) AS avg_bytes FROM _good GROUP BY host)
SELECT row_number() OVER (ORDER BY {_utf16_key('host')}) AS pos,
       host || chr(9) || ({_java_double('avg_bytes')}) AS line
FROM _mean
"""

HOST_DAY_SUMMARY = f"""
WITH {_log_rows()},
_days AS (
  SELECT host, bytes,
         DATE '1970-01-01' + CAST(floor(epoch_us(try_strptime(
              nullif(regexp_extract(middle, '{_TIME}', 1), ''), '%d/%b/%Y:%H:%M:%S %z')) / 86400000000) AS INTEGER) AS day
  FROM _good
)
SELECT host, day, CAST(sum(bytes) AS BIGINT) AS sum_bytes, count(*) AS n FROM _days GROUP BY host, day
"""

COMBINED_HOST_MEANS = f"""
WITH {_log_rows()},
_u AS (
  SELECT host, bytes AS sum_bytes, 1 AS n FROM _good
  UNION ALL SELECT host, sum_bytes, n FROM host_summaries
),
_r AS (SELECT host, CAST(sum(sum_bytes) AS BIGINT) AS sum_bytes, CAST(sum(n) AS BIGINT) AS n FROM _u GROUP BY host)
SELECT host, sum_bytes, n, CASE WHEN n <> 0 THEN CAST(sum_bytes // n AS DOUBLE) END AS mean_bytes FROM _r
"""

# --------------------------------------------------------------- summaries


def _merged_means(keys: str) -> str:
    return f"""
    WITH _r AS (SELECT {keys}, CAST(sum(sum_bytes) AS BIGINT) AS sum_bytes, CAST(sum(n) AS BIGINT) AS n
                FROM host_summaries GROUP BY {keys})
    SELECT {keys}, sum_bytes, n, CASE WHEN n <> 0 THEN CAST(sum_bytes // n AS DOUBLE) END AS mean_bytes FROM _r
    """


MERGED_HOST_MEANS = _merged_means("host")
HOST_DAY_MEANS = _merged_means("host, day")

HOST_SUMMARY_UPSERT = """
SELECT host, day, CAST(sum(sum_bytes) AS BIGINT) AS sum_bytes, CAST(sum(n) AS BIGINT) AS n,
       count(DISTINCT batch_id) AS batches, max(batch_id) AS last_batch_id
FROM host_summaries GROUP BY host, day
"""

WORD_TALLY_UPSERT = """
SELECT source, word, CAST(sum(n) AS BIGINT) AS n, count(DISTINCT batch_id) AS batches,
       max(batch_id) AS last_batch_id
FROM word_tallies GROUP BY source, word
"""

WORD_COUNT_REFRESH = f"""
SELECT source, word, CAST(sum(n) AS BIGINT) AS n, false AS refreshed FROM word_tallies
WHERE source NOT IN (SELECT file FROM text_lines) GROUP BY source, word
UNION ALL SELECT file, word, n, true FROM ({CLEAN_WORD_COUNTS_BY_FILE})
"""

# --------------------------------------------------------------- sequences


def _seq_predicates(c: str) -> dict[str, str]:
    return {
        "has_no_multiples": f"len(list_filter({c}, lambda x: x % 6 = 0 OR x % 10 = 0 OR x % 15 = 0)) = 0",
        "presence_implies": f"(NOT list_contains({c}, 4) OR list_contains({c}, 3))",
        "never_both": f"NOT (list_contains({c}, 3) AND list_contains({c}, 4))",
        "run_latch": f"(list_reduce({c}, lambda s, x: CASE WHEN x = 0 THEN (s + 1) % 5 WHEN s = 4 THEN 4 ELSE 0 END, 0) = 4)",
        "multiples_of_first": (
            f"CASE WHEN len({c}) > 0 THEN {c}[1] <> -1 AND len(list_filter({c}[2:], "
            f"lambda y: NOT coalesce(y > 0 AND CAST(y AS BIGINT) % nullif(CAST({c}[1] AS BIGINT), 0) = 0, false))) = 0 END"
        ),
        "alternates_parity": (
            f"len(list_filter(list_transform({c}, lambda x, i: x % 2 <> CASE WHEN i = 1 THEN -1 "
            f"ELSE {c}[i - 1] % 2 END), lambda b: NOT b)) = 0"
        ),
    }


_SEQ = "SELECT seq_id, list_filter(a, lambda x: x IS NOT NULL) AS c FROM int_sequences"


def _one_predicate_sql(name: str) -> str:
    return f"SELECT seq_id, {_seq_predicates('c')[name]} AS ok FROM ({_SEQ})"


HAS_NO_MULTIPLES = _one_predicate_sql("has_no_multiples")
PRESENCE_IMPLIES = _one_predicate_sql("presence_implies")
NEVER_BOTH = _one_predicate_sql("never_both")
RUN_LATCH = _one_predicate_sql("run_latch")
MULTIPLES_OF_FIRST = _one_predicate_sql("multiples_of_first")
ALTERNATES_PARITY = _one_predicate_sql("alternates_parity")

SEQUENCE_PREDICATE_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS predicate, count(*) FILTER (WHERE v) AS n_true, "
    f"count(*) FILTER (WHERE NOT v) AS n_false, count(*) FILTER (WHERE v IS NULL) AS n_null "
    f"FROM (SELECT {expr} AS v FROM ({_SEQ}))"
    for name, expr in _seq_predicates("c").items()
)

# --------------------------------------------------------------- term events

_DISTINCT_EVENTS = "SELECT * FROM term_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1"


def _path_pairs(events: str, key: str, order: str, term: str) -> str:
    return f"""
    _e AS (
      SELECT {key} AS k, {term} AS term, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS pos
      FROM ({events}) WHERE {term} IS NOT NULL
    ),
    _s AS (SELECT *, coalesce(lead(pos) OVER (PARTITION BY k, term ORDER BY pos), 9223372036854775807) AS stop FROM _e),
    _pairs AS (
      SELECT a.term, b.term AS neighbor FROM _s a JOIN _e b ON a.k = b.k AND b.pos > a.pos AND b.pos < a.stop
    )"""


CLICK_PATH_RELATIVE_FREQUENCY = f"""
WITH {_path_pairs(_DISTINCT_EVENTS, 'actor_id', 'ts, event_id', 'term')}, {_rel_freq_from('_pairs')}
SELECT term, neighbor, n, total, freq FROM _rf
"""

PURCHASE_FLAG_LATCH = f"""
SELECT actor_id, count(*) AS n_events,
       list_reduce(list(CASE WHEN term = 'purchase' THEN 1 ELSE 0 END ORDER BY ts, event_id),
                   lambda s, x: CASE WHEN x = 0 THEN (s + 1) % 5 WHEN s = 4 THEN 4 ELSE 0 END, 0) = 4 AS ok
FROM ({_DISTINCT_EVENTS}) GROUP BY actor_id
"""

# --------------------------------------------------------------- documents

DOCUMENTS_WORD_COUNT = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '{_TOKEN}')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""

DOCUMENTS_CLEAN_WORD_COUNT_BY_SOURCE = r"""
SELECT source, lower(regexp_replace(p, '[^a-zA-Z]', '', 'g')) AS word, count(*) AS n
FROM (SELECT source, unnest(string_split_regex(text, '[ \t\n\x0B\f\r-]')) AS p
      FROM documents WHERE text IS NOT NULL)
WHERE p <> '' AND regexp_full_match(p, '[^0-9_.]*\.?')
GROUP BY source, word
"""

DOCUMENTS_RELATIVE_FREQUENCY = f"""
WITH {_pieces('documents', 'doc_id', 'text')}, {_rel_freq_from('_pairs')}
SELECT term, neighbor, n, total, freq FROM _rf
"""

# --------------------------------------------------------------- nested results
# Arrays and maps; compared by the test suite after normalising them.

PIECE_TERMS = f"""
WITH {_TEXT_PAIRS}
SELECT line_id, piece, terms FROM _t WHERE len(terms) > 0
"""

OCCURRENCE_STRIPES = f"""
WITH {_TEXT_PAIRS},
_oc AS (SELECT line_id, piece, pos, term, neighbor, count(*) AS n FROM _pairs GROUP BY ALL)
SELECT line_id, piece, pos, term, map_from_entries(list(struct_pack(k := neighbor, v := n))) AS stripe
FROM _oc GROUP BY line_id, piece, pos, term
"""

CO_COUNT_STRIPES = f"""
WITH {_TEXT_PAIRS},
_c AS (SELECT term, neighbor, count(*) AS n FROM _pairs GROUP BY term, neighbor)
SELECT term, map_from_entries(list(struct_pack(k := neighbor, v := n))) AS stripe FROM _c GROUP BY term
"""

STRIPE_RELATIVE_FREQUENCY = f"""
WITH {_TEXT_PAIRS}, {_rel_freq_from('_pairs')}
SELECT term, any_value(total) AS total,
       map_from_entries(list(struct_pack(k := neighbor, v := freq))) AS stripe,
       {_bucket('term')} AS bucket
FROM _rf GROUP BY term
"""

WORD_VALUES_BY_FILE = f"""
WITH _f AS ({CLEAN_WORD_COUNTS_BY_FILE})
SELECT word, list(n ORDER BY {_utf16_key('file')}) AS counts, CAST(sum(n) AS BIGINT) AS total
FROM _f GROUP BY word
"""

CLICK_PATH_SEQUENCES = f"""
SELECT actor_id, list(term ORDER BY ts, event_id) AS terms, count(*) AS n_events
FROM ({_DISTINCT_EVENTS}) WHERE term IS NOT NULL GROUP BY actor_id
"""

CLICK_PATH_STRIPES = f"""
WITH {_path_pairs(_DISTINCT_EVENTS, 'actor_id', 'ts, event_id', 'term')}, {_rel_freq_from('_pairs')}
SELECT term, any_value(total) AS total, map_from_entries(list(struct_pack(k := neighbor, v := freq))) AS stripe
FROM _rf GROUP BY term
"""

# ------------------------------------------- associations, weights, deliveries

TOP_NEIGHBORS = f"""
WITH c AS ({PAIR_RELATIVE_FREQUENCY_ROWS}),
r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY n DESC, {_utf16_key('neighbor')}) AS place FROM c)
SELECT term, CAST(place AS INTEGER) AS rank, neighbor, n, total, freq FROM r WHERE place <= 10
"""

PAIR_LIFT = f"""
WITH c AS ({PAIR_COUNTS}),
s AS (SELECT *, sum(n) OVER (PARTITION BY term) AS total, sum(n) OVER (PARTITION BY neighbor) AS neighbor_total,
             sum(n) OVER () AS p FROM c)
SELECT term, neighbor, n, total, neighbor_total,
       n * p::DOUBLE / (total::DOUBLE * neighbor_total::DOUBLE) AS lift
FROM s
"""

FILE_WORD_WEIGHTS = f"""
WITH c AS ({CLEAN_WORD_COUNTS_BY_FILE}),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM c)
SELECT file, word, n, files, n * ln((SELECT count(DISTINCT file) FROM c)::DOUBLE / files) AS weight FROM s
"""

HOST_DAY_ROLLUP = """
SELECT host, sum(sum_bytes)::BIGINT AS sum_bytes, sum(n)::BIGINT AS n,
       CASE WHEN sum(n) <> 0 THEN (sum(sum_bytes)::BIGINT // sum(n)::BIGINT)::DOUBLE END AS mean_bytes
FROM host_summaries WHERE day BETWEEN DATE '2026-03-02' AND DATE '2026-03-05' GROUP BY host
"""

STRICT_LOG_LOAD = f"""
WITH l AS ({INGESTED_LOG_LINES}),
h AS (SELECT DISTINCT line_id, date_trunc('hour', arrived::TIMESTAMP) AS hour FROM log_lines),
d AS (
  SELECT l.file, h.hour, (list(l.line_id ORDER BY l.line_no, l.line_id) FILTER (WHERE status = 'bad_bytes'))[1] AS bad_line_id,
         count(*) FILTER (WHERE status = 'ok') AS n_ok, sum(bytes) FILTER (WHERE status = 'ok') AS s
  FROM l JOIN h USING (line_id) GROUP BY l.file, h.hour
)
SELECT file, hour, bad_line_id IS NULL AS loaded, CASE WHEN bad_line_id IS NULL THEN n_ok ELSE 0 END AS n,
       CASE WHEN bad_line_id IS NULL THEN coalesce(s, 0)::BIGINT ELSE 0 END AS sum_bytes, bad_line_id
FROM d
"""

STRIPE_SEGMENTS = f"""
WITH {_TEXT_PAIRS},
{_rel_freq_from("_pairs")},
_placed AS (
  SELECT *, (row_number() OVER (PARTITION BY term ORDER BY {_utf16_key('neighbor')}) - 1) // 1000 + 1 AS segment FROM _rf
)
SELECT term, CAST(segment AS INTEGER) AS segment, total,
       map_from_entries(list(struct_pack(k := neighbor, v := freq))) AS stripe
FROM _placed GROUP BY term, segment, total
"""

CLICK_SESSIONS = """
WITH _e AS (
  SELECT actor_id, ts AT TIME ZONE 'UTC' AS ts, event_id, term FROM term_events WHERE term IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
_s AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY actor_id ORDER BY ts, event_id) <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS opens FROM _e
),
_n AS (
  SELECT *, sum(opens) OVER (PARTITION BY actor_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no FROM _s
)
SELECT actor_id, CAST(session_no AS BIGINT) AS session_no, min(ts) AS started, max(ts) AS ended, count(*) AS n_events,
       first(term ORDER BY ts, event_id) AS first_term, last(term ORDER BY ts, event_id) AS last_term
FROM _n GROUP BY actor_id, session_no
"""

WEB_TRAFFIC_REPORT = f"""
WITH {_log_rows()},
_r AS (
  SELECT host, bytes,
         DATE '1970-01-01' + CAST(floor(epoch_us(try_strptime(
              nullif(regexp_extract(middle, '{_TIME}', 1), ''), '%d/%b/%Y:%H:%M:%S %z')) / 86400000000) AS INTEGER) AS day,
         CASE WHEN regexp_matches(middle, '^[^"]*"[^" ]+ [^" ]+ [^" ]+"')
              THEN split_part(regexp_extract(middle, '^[^"]*"[^" ]+ ([^" ]+) [^" ]+"', 1), '?', 1) END AS path,
         try_cast(nullif(regexp_extract(middle, '^[^"]*"[^"]*" ([0-9][0-9][0-9])( |$)', 1), '') AS INTEGER) AS code
  FROM _good
)
SELECT day, path, count(*) AS requests, count(DISTINCT host) AS hosts,
       count(*) FILTER (WHERE code BETWEEN 400 AND 599) AS errors, CAST(sum(bytes) AS BIGINT) AS sum_bytes
FROM _r GROUP BY day, path
"""

EXPIRED_STORE_VERSIONS = """
WITH _v AS (SELECT DISTINCT file, date_trunc('hour', arrived AT TIME ZONE 'UTC') AS hour FROM log_lines),
_n AS (SELECT *, lead(hour) OVER (PARTITION BY file ORDER BY hour) AS replaced FROM _v)
SELECT file, hour, replaced, coalesce(replaced <= TIMESTAMP '2026-03-06', false) AS expired FROM _n
"""

CUSTOMER_RECOMMENDATIONS = f"""
WITH {_path_pairs("SELECT * FROM lineitem", "l_orderkey", "l_linenumber NULLS FIRST, l_partkey NULLS FIRST", "l_partkey")},
{_rel_freq_from("_pairs")},
_bought AS (
  SELECT DISTINCT o_custkey, l_partkey FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL
),
_scores AS (
  SELECT o_custkey, neighbor, CAST(sum(1000000 * n // total) AS BIGINT) AS score
  FROM _bought JOIN _rf ON l_partkey = term GROUP BY o_custkey, neighbor
)
SELECT o_custkey, CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY score DESC, neighbor) AS INTEGER) AS rank,
       neighbor AS l_partkey, score
FROM _scores WHERE NOT EXISTS (SELECT 1 FROM _bought WHERE _bought.o_custkey = _scores.o_custkey AND _bought.l_partkey = _scores.neighbor)
QUALIFY rank <= 10
"""
