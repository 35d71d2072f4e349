"""End-to-end jobs and reports.

Every public function here whose signature is ``(spark, folder)`` reads the
input tables stored in ``folder`` and returns one result DataFrame.
"""
