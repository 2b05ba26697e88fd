"""brandpulse: brand momentum analytics on Spark.

Turns consumer-panel penetration and value-driver data, delivered as
spreadsheet workbooks or as tables, into ranked priority reports (brands
whose penetration is tangible, growing and accelerating, with the share of
their value change due to buyers, frequency and spend) and momentum-risk
reports (an owner's brands whose growth is slowing or decline speeding up).
"""
