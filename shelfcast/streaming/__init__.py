"""Streaming jobs that incrementally update stored tables as new input files arrive.

Reports can arrive months late and must still be processed, so no job uses a watermark. A job
restarted with the same `output_dir` resumes where it stopped. Each `*_sql` module defines the
matching streaming module's expected final results in DuckDB SQL, which the tests compare against.
"""
