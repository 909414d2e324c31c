"""tabscore: binary classification on large tables and streams, built on Spark.

The library ingests raw intake files and JSON scoring requests, profiles labelled
records, fits leakage-free preprocessing, tunes and compares three model families,
scores batches and streams with the chosen model, and turns request logs and scraped
metrics into monitoring panels. Every step is a DataFrame job; nothing collects data
rows on the driver.
"""

__version__ = "0.1.0"
