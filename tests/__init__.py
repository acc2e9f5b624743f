import os

# Spark already uses all cores during the tests, so limit NumPy to one thread to avoid CPU oversubscription.
os.environ.setdefault("OMP_NUM_THREADS", "1")
