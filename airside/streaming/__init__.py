"""Streaming jobs that incrementally update stored tables as source files arrive.

Every job takes ``(spark, source_dir, target_dir, pace)``. By default it processes all available
data, stops, and returns the stored table. Rerunning it with the same ``target_dir`` resumes where
it left off. Rows can arrive weeks late and must not be dropped, so no watermarks are used. Instead,
each micro-batch updates the affected part of the stored table. Results are independent of arrival
order, batch boundaries and restarts.
"""
