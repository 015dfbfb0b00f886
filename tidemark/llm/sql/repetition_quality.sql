-- uses: document_words
WITH limits(n, share) AS (
  VALUES (3, NULL::DOUBLE), (5, 0.15), (6, 0.14), (7, 0.13), (8, 0.12), (9, 0.11), (10, 0.10)),
placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words),
ahead AS (
  SELECT *, list(word) OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
  FROM placed),
grams AS (
  SELECT doc_id, place, length(word) AS chars, n, share,
         CASE WHEN len(next_words) >= n THEN array_to_string(next_words[1:n], ' ') END AS gram
  FROM ahead, limits),
marked AS (
  SELECT * EXCLUDE (gram), CASE WHEN count(gram) OVER same > 1
    AND (n = 3 OR place > min(place) OVER same) THEN place + n END AS reach
  FROM grams WINDOW same AS (PARTITION BY doc_id, n, gram)),
covered AS (
  SELECT *, place < max(reach) OVER (PARTITION BY doc_id, n ORDER BY place) AS inside FROM marked),
by_length AS (
  SELECT doc_id, n, count(*) FILTER (inside) AS n_inside, sum(chars) AS word_chars,
         sum(chars) FILTER (inside) > share * sum(chars) AS fails
  FROM covered GROUP BY doc_id, n, share),
by_words AS (
  SELECT doc_id, max(word_chars) AS chars, max(n_inside) FILTER (n = 3) AS n_inside,
         string_agg('dup_' || n || 'gram_chars', ',' ORDER BY n) FILTER (fails) AS failed_lengths
  FROM by_length GROUP BY doc_id),
lines AS (
  SELECT doc_id, count(*) - 1 AS n_again,
         length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
  FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM document_words)
  GROUP BY doc_id, line),
by_lines AS (
  SELECT doc_id, sum(n_again) AS n_again, sum(n_again * chars) AS chars_again
  FROM lines WHERE chars > 0 GROUP BY doc_id),
measured AS (
  SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
         len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
         coalesce(n_again, 0)::BIGINT AS n_dup_lines, coalesce(n_inside, 0) AS n_repeat_words,
         n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
         concat_ws(',', CASE WHEN n_words < 50 THEN 'too_short' END,
                   CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeat_words' END,
                   CASE WHEN chars_again > 0.2::DOUBLE * chars THEN 'dup_line_chars' END,
                   failed_lengths) AS failed_rules
  FROM document_words LEFT JOIN by_words USING (doc_id) LEFT JOIN by_lines USING (doc_id))
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM measured
