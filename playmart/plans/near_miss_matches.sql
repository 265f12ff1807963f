-- Play keys missing the catalog exactly but matching it after NFC, lower case
-- and trimming, with at most 0.01 s of length difference.
WITH missed AS (
  SELECT song, artist, length, count(*) AS plays
  FROM listen_events e
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM song_records r
                    WHERE r.title = e.song AND r.artist_name = e.artist AND r.duration = e.length)
  GROUP BY 1, 2, 3)
SELECT m.song, m.artist, m.length, m.plays,
       coalesce(list_sort(list(DISTINCT r.song_id) FILTER (WHERE r.song_id IS NOT NULL)), CAST([] AS VARCHAR[])) AS song_ids
FROM missed m JOIN song_records r
  ON trim(lower(nfc_normalize(r.title)), E' \t\n\r\f\v') = trim(lower(nfc_normalize(m.song)), E' \t\n\r\f\v')
 AND trim(lower(nfc_normalize(r.artist_name)), E' \t\n\r\f\v') = trim(lower(nfc_normalize(m.artist)), E' \t\n\r\f\v')
 AND abs(r.duration - m.length) <= 0.01
GROUP BY 1, 2, 3, 4
