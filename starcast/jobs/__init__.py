"""End-to-end jobs that turn raw rating and template lines into tables and submissions.

Each job writes one versioned directory per output under ``out_dir`` and returns its main result.
Jobs are safe to rerun on the same directory at any time.
"""
