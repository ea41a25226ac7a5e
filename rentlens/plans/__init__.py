"""End-to-end jobs. Each public function takes a SparkSession and the folder
holding the tables (plus optional parameters) and returns a lazy DataFrame."""
