-- Every lookup with its stored row as '|'-joined text.
SELECT l.lookup_id, l.entity, l.key_id,
  COALESCE(p.photo_id, d.disk_id, r.ram_id) IS NOT NULL AS found,
  CASE l.entity
    WHEN 'photo' THEN p.description || '|' || CAST(p.disk_size_needed AS VARCHAR)
    WHEN 'disk' THEN d.manufacturing_company || '|' || CAST(d.speed AS VARCHAR) || '|' || CAST(d.free_space AS VARCHAR)
                     || '|' || CAST(d.cost_per_byte AS VARCHAR)
    WHEN 'ram' THEN CAST(r.size AS VARCHAR) || '|' || r.company
  END AS summary
FROM lookups l
LEFT JOIN photo p ON l.entity = 'photo' AND p.photo_id = l.key_id
LEFT JOIN disk d ON l.entity = 'disk' AND d.disk_id = l.key_id
LEFT JOIN ram r ON l.entity = 'ram' AND r.ram_id = l.key_id
