"""Array operations that run inside Spark tasks on bounded-size blocks of rows."""
