"""Incremental jobs: commission figures and file scorecards kept current as files arrive,
and the receipts table upserted from newly landed sheet rows."""
