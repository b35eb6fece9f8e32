SELECT content, day, line FROM availability_lines WHERE url = 'http://www.zorvanel.example/'
