from bankloom.sources.warehouse import Warehouse


class CrashingWarehouse(Warehouse):
    """A warehouse that simulates a crash immediately before or after a commit."""

    def __init__(self, warehouse, after_commit):
        super().__init__(warehouse.spark, warehouse.root)
        self.after_commit = after_commit

    def publish(self, manifest):
        if self.after_commit:
            super().publish(manifest)
        raise RuntimeError("crashed on purpose")
