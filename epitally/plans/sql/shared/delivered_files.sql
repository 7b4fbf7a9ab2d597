SELECT file_id, list_transform(coalesce(fields, []), lambda name: lower(name)) AS names,
       list_bool_and(list_transform(
           ['tahun', 'nama_kabupaten_kota', 'kelompok_umur', 'jenis_kelamin', 'jumlah_kasus'],
           lambda needed: len(list_filter(names, lambda name: name = needed)) = 1
       )) AS has_good_header
FROM (SELECT DISTINCT file_id FROM csv_lines)
LEFT JOIN (SELECT file_id, fields FROM delivered_fields WHERE line_no = 1) USING (file_id)
