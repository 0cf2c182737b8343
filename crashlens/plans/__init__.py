"""Jobs and reports composed from the operators.

Every ``run_<name>(spark, data_dir)`` function reads the input tables of
``data_dir`` and returns the report as a lazy DataFrame.
"""
