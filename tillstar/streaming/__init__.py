"""Structured Streaming versions of ingestion, cleaning, the star schema load and some reports.

Each job stores its tables and checkpoint in one folder and resumes from that checkpoint on restart.
No job uses a watermark, because order lines can arrive months late and must still be counted.
"""
