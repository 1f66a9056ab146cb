"""PII detection and redaction using built-in Spark functions.

Strict patterns match unambiguous spans (``patterns``). Loose patterns generate many more, possibly overlapping,
candidates with format and context features (``candidates``). Boosted trees compiled to SQL score the candidates
(``boosting``), and a calibrated threshold per PII type selects which to redact (``redaction``). All processing
is row-local, so text is never shuffled or passed to a Python UDF.
"""
