"""Jobs over a folder of input tables, their shared stages, and check SQL for the tests."""
