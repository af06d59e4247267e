"""poolspeed: mortgage-pool prepayment analytics as Spark jobs.

The package projects how fast pools of mortgage loans pay off early (SMM and
CPR under constant-CPR, PSA-ramp and refinancing S-curve models), cleans and
validates monthly pool factor tapes, measures observed speeds, and serves
projection requests.  Every job is a DataFrame -> DataFrame transformation made
of built-in Spark expressions, so the same code runs on a few pools or on a
whole loan book spread over a cluster.

Layout:
  sources/    declared table schemas and readers (batch and streaming)
  functions/  Column-level formulas (rate conversions, PSA, S-curve, text)
  operators/  reusable DataFrame operators (dedup, validation, projection, ...)
  plans/      the named jobs: read tables, wire operators, write results
  streaming/  Structured Streaming versions of the tape jobs
"""

__version__ = "0.1.0"
