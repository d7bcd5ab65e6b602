"""The jobs. Each takes a session and an input folder, writes its outputs and returns a DataFrame.

A job that writes accepts an ``output_dir``. Without one it uses a new folder in the shared
checkpoint folder.
"""
