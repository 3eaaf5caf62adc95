"""Jobs: each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (posts, newsgroups, stop_terms,
runs, deployments, requests, vector_requests).  Jobs that write tables put
them under the session's checkpoint folder unless given an output path.
"""
