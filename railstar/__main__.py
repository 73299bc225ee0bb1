from railstar.cli import main

raise SystemExit(main())
