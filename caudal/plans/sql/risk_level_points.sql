SELECT * FROM (VALUES ('alto', 60), ('medio', 35), ('bajo', 15), (NULL, 25)) AS scale (level, points)
