from txwatch.cli import main

raise SystemExit(main())
