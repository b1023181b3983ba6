"""``python -m txnlake <job>`` runs one of the scheduled jobs."""

import sys

from txnlake.plans.cli import main

sys.exit(main())
