"""Write small tables into a data folder, as the registered functions read them."""

import os


def data_folder(spark, path, **tables):
    """Write each DataFrame as ``<path>/<name>.parquet`` and return the folder."""
    for name, df in tables.items():
        df.write.parquet(os.path.join(str(path), f"{name}.parquet"))
    return str(path)
