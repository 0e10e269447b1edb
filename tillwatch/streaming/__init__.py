"""Structured Streaming jobs.

Each job is a function that returns a configured ``DataStreamWriter``. Pass it to
``runner.run_available_now`` to process the available data and stop, or to
``runner.start_with_interval`` to run it continuously.
"""
