"""Jobs over a landing area's tables. Every job takes a Spark session and the
folder holding the tables, composes operators, and returns a DataFrame;
jobs that persist results write them under the session's shared work folder
first and return what they wrote."""
