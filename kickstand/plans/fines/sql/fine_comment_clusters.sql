-- Two wordings are linked if they agree once the place of their first difference is cut from the longer or from both.
WITH RECURSIVE wordings AS (
    SELECT wording, string_split(wording, '') AS letters, count(*) AS payments FROM $worded_fines GROUP BY wording
), compared AS (
    SELECT a.wording AS longer, b.wording AS shorter, a.letters AS x, b.letters AS y,
           list_position([pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(x, y)], true) AS place
    FROM wordings AS a JOIN wordings AS b ON len(a.letters) - len(b.letters) IN (0, 1) AND a.wording <> b.wording
), links AS (
    SELECT unnest([longer, shorter]) AS source, unnest([shorter, longer]) AS target
    FROM compared
    WHERE x[place + 1:] = y[place + 1 - (len(x) - len(y)):]
), reached AS (
    SELECT wording, wording AS member FROM wordings
    UNION
    SELECT wording, target FROM reached JOIN links ON source = member
)
SELECT w.wording, w.payments, first(m.wording ORDER BY m.payments DESC, m.wording) AS canonical,
       count(*) AS cluster_size
FROM wordings AS w JOIN reached USING (wording) JOIN wordings AS m ON m.wording = member
GROUP BY ALL
