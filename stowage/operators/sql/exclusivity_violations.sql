-- Attachments whose module maker differs from the disk maker.
WITH att AS (
  SELECT DISTINCT rod.ram_id, rod.disk_id
  FROM ram_on_disk rod
  WHERE rod.ram_id IN (SELECT ram_id FROM ram) AND rod.disk_id IN (SELECT disk_id FROM disk)
)
SELECT att.disk_id, att.ram_id, d.manufacturing_company, r.company,
       lower(regexp_replace(r.company, '^[ \t\xA0]+|[ \t\xA0]+$', '', 'g'))
         = lower(regexp_replace(d.manufacturing_company, '^[ \t\xA0]+|[ \t\xA0]+$', '', 'g')) AS only_spelling
FROM att JOIN ram r ON r.ram_id = att.ram_id JOIN disk d ON d.disk_id = att.disk_id
WHERE r.company <> d.manufacturing_company
