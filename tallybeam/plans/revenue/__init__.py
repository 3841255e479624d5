"""Percent-of-completion revenue: a job's contract value is recognised in proportion to the cost incurred.

``events``       job events: costs, contract changes and recalculation dates
``timelines``    events as validity intervals, for point-in-time lookups in reports
``days``         each job's state on every date that has an event
``recognition``  rules that derive percent complete and revenue from that state
``ledger``       events and daily states combined into the revenue ledger and its intermediate tables
``refresh``      updates to the stored ledger as postings arrive
``unbilled``     jobs excluded from revenue reports
``booked``       revenue as it was actually posted, for comparison
"""
