"""skyledger: a Spark engine for daily weather-station readings.

It discovers station files on HTML index pages, lands downloaded files as
raw rows, cleans them into a typed daily table, rolls them up per station
and year, keeps both tables unique by key with gap-free row ids, and answers
page, lookup and count queries, single or in bulk from a request log.
"""
