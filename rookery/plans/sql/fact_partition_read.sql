SELECT * FROM fact WHERE year = 2024 AND time_class_id = sha1('blitz')
