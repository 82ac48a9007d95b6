"""Column expressions composed of Spark built-ins, which run entirely in the JVM.

Building each expression node takes several Python-to-JVM calls, so the large expressions take
column names and are cached per name.
"""
