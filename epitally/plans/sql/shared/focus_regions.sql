SELECT unnest([
    'KOTA ARVENDRA',
    'KABUPATEN BELUMIRAZ',
    'KABUPATEN CORISOVAN',
    'KOTA DAVUTAVIR',
    'KABUPATEN ELZOLUNEK'
]) AS region
