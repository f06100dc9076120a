-- Every phrase of two or three words counted once per note; those in at least 1 % of a district's notes.
WITH notes AS (
  SELECT DISTINCT ON (task_id) task_id, omppropid, notes FROM daily_tasks
  WHERE lower(rtrim(activity)) = 'work' AND notes IS NOT NULL
), split AS (
  SELECT p.district, n.task_id, list_transform(regexp_extract_all(n.notes, '[\p{L}\p{M}\p{Nd}]+'), lambda w: lower(w)) AS words
  FROM notes n LEFT JOIN properties p ON p.omppropid = n.omppropid
), phrases AS (
  SELECT district, task_id, unnest(list_distinct(list_concat(
    list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]),
    list_transform(range(1, len(words) - 1), lambda i: words[i] || ' ' || words[i + 1] || ' ' || words[i + 2])))) AS phrase
  FROM split
), totals AS (
  SELECT district, count(*) AS total_notes FROM split GROUP BY district
)
SELECT p.district, phrase, count(*) AS nnotes, total_notes
FROM phrases p JOIN totals t ON t.district IS NOT DISTINCT FROM p.district
GROUP BY ALL HAVING count(*) >= 0.01 * total_notes
