"""arealens: socioeconomic area panels on Spark.

Collects survey answers per area and year into a clean panel, loads a star
schema, and computes reports, trends and dashboard tables over it, all as
DataFrame jobs that scale with the number of areas, years and responses.
"""

__version__ = "0.1.0"
