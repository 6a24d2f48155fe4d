"""casewise: cohort selection and survey sampling over case-system exports, on Spark.

The package turns raw, dirty exports of a defence office's case system into the
eligible-case cohort, one demographic row per person, a sampling frame, a cleaned
frame, repeatable samples, survey weights and data-quality reports. Every step is a
DataFrame-to-DataFrame function built from native Spark expressions.
"""

__version__ = "0.1.0"
