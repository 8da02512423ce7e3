"""DuckDB reference queries for :mod:`eventlens.plans.words`."""

from eventlens.plans.shared_sql import WORDS, assign_word_windows

WORD_OCCURRENCES = """
SELECT line_id, arrived_at, generate_subscripts(words, 1) AS pos, unnest(words) AS word
FROM (SELECT *, regexp_extract_all(line, '[A-Za-z0-9_]+') AS words FROM text_lines)
"""

WORD_COUNTS = f"""
SELECT window_end - INTERVAL 30 SECOND AS window_start, window_end, word, count(*) AS cnt
FROM {assign_word_windows(WORDS)} GROUP BY ALL
"""

TOP_WORDS = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, word) AS rnk,
       word, cnt
FROM ({WORD_COUNTS}) QUALIFY rnk <= 2
"""

WORD_REPORT_LINE = "strftime(window_end, '%Y-%m-%d %H:%M:%S') || ' word: ' || word || ' count: ' || cnt"

TOP_RECENT_COUNTS = f"""
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, inner_end DESC, word) AS rnk,
       word, cnt, inner_end, {WORD_REPORT_LINE} AS report
FROM (SELECT word, cnt, c.window_end AS inner_end,
             c.window_end + to_seconds(unnest(range(5, 35, 5))) AS window_end
      FROM ({WORD_COUNTS}) c)
QUALIFY rnk <= 2
"""

TOP_WORDS_PER_SENDER = f"""
SELECT window_end, sender,
       row_number() OVER (PARTITION BY window_end, sender ORDER BY cnt DESC, word) AS rnk, word, cnt
FROM (SELECT window_end, sender, word, count(*) AS cnt FROM {assign_word_windows(WORDS)} GROUP BY ALL)
QUALIFY rnk <= 2
"""

TOP_PHRASES = f"""
WITH split AS (
    SELECT arrived_at, regexp_extract_all(line, '[A-Za-z0-9_]+') AS words FROM text_lines
), phrases AS (
    SELECT arrived_at, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS phrase FROM split
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, phrase) AS rnk,
       phrase, cnt
FROM (SELECT window_end, phrase, count(*) AS cnt FROM {assign_word_windows("phrases")} GROUP BY ALL)
QUALIFY rnk <= 2
"""

TRENDING_WORDS = f"""
WITH counts AS ({WORD_COUNTS}), gains AS (
    SELECT c.window_end, c.word, c.cnt, coalesce(p.cnt, 0) AS prev_cnt, c.cnt - prev_cnt AS gain
    FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.window_end = c.window_start
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, word) AS rnk,
       word, cnt, prev_cnt, gain
FROM gains WHERE gain > 0 QUALIFY rnk <= 2
"""

UNICODE_WORD_COUNTS = r"""
SELECT date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS window_end, word, count(*) AS cnt
FROM (SELECT arrived_at, unnest(regexp_extract_all(line, '[\pL\pM\p{Nd}_]+')) AS word FROM text_lines)
GROUP BY ALL
"""

CORPUS_WORD_COUNTS = """
SELECT word, count(*) AS cnt, row_number() OVER (ORDER BY count(*) DESC, word) AS rnk
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS word FROM documents)
GROUP BY word
"""

WORD_BURSTS = f"""
WITH counts AS (
    SELECT date_trunc('minute', arrived_at) AS minute, word, count(*) AS cnt FROM {WORDS} GROUP BY ALL
), surges AS (
    SELECT * FROM counts
    QUALIFY cnt >= 5 AND cnt * sum(cnt) OVER ()
        >= 5 * sum(cnt) OVER (PARTITION BY word) * sum(cnt) OVER (PARTITION BY minute)
), runs AS (
    SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY word ORDER BY minute)) AS run
    FROM surges
)
SELECT word, min(minute) AS burst_start, max(minute) + INTERVAL 1 MINUTE AS burst_end,
       sum(cnt)::BIGINT AS cnt, max(cnt) AS peak_cnt
FROM runs GROUP BY word, run
"""

VOCABULARY_GROWTH = f"""
WITH words AS (
    SELECT date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS window_end, word FROM {WORDS}
), debuts AS (
    SELECT min(window_end) AS debut FROM words GROUP BY word
)
SELECT window_end, count(*) AS occurrences, count(DISTINCT word) AS distinct_words,
       (SELECT count(*) FROM debuts WHERE debut = window_end) AS new_words,
       (SELECT count(*) FROM debuts WHERE debut <= window_end) AS vocabulary
FROM words GROUP BY window_end
"""
