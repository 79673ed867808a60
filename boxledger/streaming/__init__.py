"""Tables that Structured Streaming keeps up to date as files arrive.

Provider files can arrive more than a year late and late rows must not be dropped, so no query here
sets a watermark. Results are independent of input order and micro-batch boundaries.
"""
