SELECT text FROM tweets
